"""Timetable transformations: service dates, stop times and trip timings.

A *call* is a trip's visit to one stop (a stop time). A trip runs on every *service date* of its service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    struct,
    unix_date,
    xxhash64,
)

from ridelake.functions.clocks import clock_number
from ridelake.functions.dates import date_from_key
from ridelake.functions.ids import stop_code
from ridelake.operators.sequences import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    Fold,
    MaxFold,
    MinFold,
    LagFold,
    scan,
)


def service_dates(calendar_dates: DataFrame) -> DataFrame:
    """Return the distinct ``service_id`` and ``service_date`` pairs, dropping invalid dates."""
    distinct_dates = calendar_dates.select("service_id", "date").distinct()
    return distinct_dates.select(
        "service_id", date_from_key(col("date")).alias("service_date")
    ).dropna()


def build_service_day_bitmasks(dates: DataFrame, *keys: Column | str) -> DataFrame:
    """Encode each key's service dates as a ``days`` bitmask, with one row per 64-day bucket (``stretch``)."""
    bucket = expr("shiftright(unix_date(service_date), 6) AS stretch")
    bitmask = expr("bit_or(shiftleft(1L, unix_date(service_date) & 63)) AS days")
    return dates.groupBy(*keys, bucket).agg(bitmask)


def collect_service_days(dates: DataFrame) -> DataFrame:
    """Collect the service dates of each ``service_id`` into an array of ``days`` since the Unix epoch."""
    return dates.groupBy("service_id").agg(
        collect_set(unix_date("service_date")).alias("days")
    )


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Add ``stop_code``, and ``arrival`` and ``departure`` in seconds. Duplicates are kept."""
    return stop_times.withColumns(
        {
            "stop_code": stop_code(col("stop_id")),
            "arrival": clock_number(col("arrival_time")),
            "departure": clock_number(col("departure_time")),
        }
    )


def scan_trips(df: DataFrame, distinct: bool = True, **folds: Fold) -> DataFrame:
    """Add window aggregates over each trip in stop order, deduplicating rows by default."""
    return scan(df, ["trip_id"], ["stop_sequence"], folds, distinct=distinct)


def compute_call_timings(
    stop_times: DataFrame, unit: str = "hhmmss", distinct: bool = False
) -> DataFrame:
    """Compute the dwell, leg, cumulative and total trip duration for each call.

    The legacy warehouse logic subtracts packed ``hhmmss`` numbers, so 07:59:00 to 08:00:00 gives
    4100. That remains the default for backward compatibility; use ``seconds`` for true durations.
    """
    arrival = col("arrival_time_number")
    departure = col("departure_time_number")
    parsed_times = stop_times.select(
        "trip_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        clock_number(col("departure_time"), unit).alias("departure_time_number"),
        clock_number(col("arrival_time"), unit).alias("arrival_time_number"),
        "stop_sequence",
    )
    return scan_trips(
        parsed_times,
        distinct,
        left_previous=LagFold(departure),
        first_arrival=MinFold(arrival, PRECEDING_FRAME),
        trip_start=MinFold(departure, UNBOUNDED_FRAME),
        trip_end=MaxFold(arrival, UNBOUNDED_FRAME),
    ).select(
        *parsed_times.columns,
        (departure - arrival).alias("stop_duration"),
        (arrival - col("left_previous")).alias("from_prev_stop_duration"),
        (arrival - col("first_arrival")).alias("cum_trip_duration"),
        (col("trip_end") - col("trip_start")).alias("total_trip_duration"),
    )


def compute_trip_spans(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return ``trips`` that have calls, with earliest departure (``start``) and latest arrival (``end``)."""
    by_trip = parse_stop_times(stop_times).groupBy("trip_id")
    return by_trip.agg(
        F.min("departure").alias("start"), F.max("arrival").alias("end")
    ).join(trips, "trip_id")


def group_dates_by_service_pattern(
    services: DataFrame, dates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Group the dates on which a key, such as a route, runs exactly the same set of services.

    A timetable has hundreds of dates but few service patterns, so a daily metric is computed once
    for the earliest date of each pattern, its ``typical_date``, and reused for the others.

    ``services`` lists each ``service_id`` used by the ``keys``, or by the whole network if ``keys`` is
    empty. Returns two DataFrames: the services active on each typical date, and a mapping from each
    typical date to every ``service_date`` it represents.
    """
    active_services = (
        services.select(*keys, "service_id").distinct().join(dates, "service_id")
    )
    # Fingerprint each set of services with two sums of 64-bit hashes to avoid collecting it into one row.
    hashes = [
        xxhash64(lit(seed), "service_id").cast("decimal(20, 0)") for seed in (1, 2)
    ]
    pattern_window = Window.partitionBy(*keys, "kind")
    date_mapping = (
        active_services.groupBy(*keys, "service_date")
        .agg(struct(*map(F.sum, hashes)).alias("kind"))
        .select(
            *keys,
            F.min("service_date").over(pattern_window).alias("typical_date"),
            "service_date",
        )
    )
    typical_services = date_mapping.filter("service_date = typical_date").join(
        active_services, [*keys, "service_date"]
    )
    return typical_services.select(*keys, "typical_date", "service_id"), date_mapping
