"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    rpad,
    trunc,
    unix_date,
    weekofyear,
)

from ridelake.functions.dates import (
    DAY_SECONDS,
    date_key,
    is_weekend,
    iso_week,
    iso_weekday,
    iso_year,
)
from ridelake.functions.values import lookup

FIRST_DAY = date(1970, 1, 1)
LAST_DAY = date(2049, 12, 31)

# English labels: ordinal suffixes other than "th", quarter names, and the padded width of day and month names.
_DAY_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_QUARTER_NAMES = {1: "First", 2: "Second", 3: "Third", 4: "Fourth"}
_NAME_WIDTH = 9


def dim_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive range, ordered by date.

    ``year_actual`` is the ISO year, to match ``week_of_year``, while the first and last day of the year
    use the calendar year. Day and month names are right-padded with spaces to a fixed width.
    """
    offsets = spark.range((end_date - start_date).days + 1)
    days = offsets.select(date_add(lit(start_date), col("id").cast("int")).alias("day"))
    return days.select(
        *(
            column.alias(name)
            for name, column in _build_date_attributes(col("day")).items()
        )
    )


def is_in_calendar(day: Column) -> Column:
    """Check whether a date is in the default date dimension. The range has no gaps, so no join is needed."""
    return day.between(FIRST_DAY, LAST_DAY)


def _build_date_attributes(day: Column) -> dict[str, Column]:
    day_of_month = dayofmonth(day)
    weekday = iso_weekday(day)
    week_start = trunc(day, "week")
    quarter_start = trunc(day, "quarter")
    year_start = trunc(day, "year")
    return {
        "id": date_key(day),
        "date_actual": day,
        "epoch": unix_date(day).cast("long") * DAY_SECONDS,
        "day_suffix": concat(day_of_month, lookup(day_of_month, _DAY_SUFFIXES, "th")),
        "day_name": rpad(date_format(day, "EEEE"), _NAME_WIDTH, " "),
        "day_of_week": weekday,
        "day_of_month": day_of_month,
        "day_of_quarter": datediff(day, quarter_start) + 1,
        "day_of_year": dayofyear(day),
        "week_of_month": ceil(day_of_month / 7).cast("int"),
        "week_of_year": weekofyear(day),
        "week_of_year_iso": concat_ws("-", iso_week(day), weekday),
        "month_actual": month(day),
        "month_name": rpad(date_format(day, "MMMM"), _NAME_WIDTH, " "),
        "month_name_abbreviated": date_format(day, "MMM"),
        "quarter_actual": quarter(day),
        "quarter_name": lookup(quarter(day), _QUARTER_NAMES),
        "year_actual": iso_year(day),
        "first_day_of_week": week_start,
        "last_day_of_week": date_add(week_start, 6),
        "first_day_of_month": trunc(day, "month"),
        "last_day_of_month": last_day(day),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": last_day(add_months(quarter_start, 2)),
        "first_day_of_year": year_start,
        "last_day_of_year": last_day(add_months(year_start, 11)),
        "mmyyyy": date_format(day, "MMyyyy"),
        "mmddyyyy": date_format(day, "MMddyyyy"),
        "weekend_indr": is_weekend(day),
    }
