"""Column expressions for dates, ISO weeks and UTC periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    lit,
    lpad,
    month,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    weekday,
    weekofyear,
    when,
    year,
)

HALF_HOUR_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
SECOND_MICROS = 1_000_000


def date_from_key(yyyymmdd: Column) -> Column:
    """Convert an eight-digit date key to a date, or null if the key is invalid."""
    iso_date = regexp_replace(
        yyyymmdd.cast("string"), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    )
    return when(yyyymmdd.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def date_key(date: Column) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return iso_weekday(date) >= 6


def iso_year(date: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), date)


def iso_week(date: Column) -> Column:
    """Format a date as its ISO year and week, e.g. ``2021-W52``."""
    week = lpad(weekofyear(date).cast("string"), 2, "0")
    return concat(iso_year(date).cast("string"), lit("-W"), week)


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(period_seconds * SECOND_MICROS)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(period_index * period_seconds)


def floor_time(timestamp: Column, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC period."""
    return period_start(period_number(timestamp, period_seconds), period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def date_from_epoch(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY_SECONDS).try_cast("int"))
