"""Aggregation of the arrival history into passages.

A *passage* is one vehicle arriving at one stop. It appears in several polls, with varying delays. A
*live reading* is an observation with a real-time delay reported by the vehicle itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_micros

from ridelake.functions.dates import HOUR_SECONDS, date_from_epoch
from ridelake.functions.ids import line_of_pattern

MAX_PLAUSIBLE_DELAY_SECONDS = 2 * HOUR_SECONDS

PASSAGE_KEYS = [
    "cluster_id",
    "pattern_id",
    "stop_id",
    "trip_id",
    "service_day",
    "scheduled_arrival",
]
PASSAGE_SCHEMA = """cluster_id string, pattern_id string, stop_id string, trip_id string,
    service_day bigint, scheduled_arrival int"""

# A vehicle is on time from one minute early to five minutes late.
EARLY_THRESHOLD_SECONDS = -60
LATE_THRESHOLD_SECONDS = 300


def live_readings(arrival_log: DataFrame) -> DataFrame:
    """Return the live readings with non-null passage keys, adding ``line_id``. Duplicates are kept."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*PASSAGE_KEYS, "arrival_delay"]
    )
    return arrival_log.filter(f"realtime = true AND {not_null_filter}").select(
        *PASSAGE_KEYS, _line_id_column(), "call_timestamp", "arrival_delay"
    )


def is_plausible_delay(
    delay_col: str, max_seconds: int = MAX_PLAUSIBLE_DELAY_SECONDS
) -> Column:
    """Check that a delay is within ``max_seconds``. Larger ones are feed errors, usually off by a day."""
    return col(delay_col).between(-max_seconds, max_seconds)


def passage_delays(arrival_log: DataFrame) -> DataFrame:
    """Return each passage's first and latest live reading, and the number of ``polls`` with a reading.

    Unused columns are pruned; without ``polls`` this needs only one shuffle.
    """
    poll_count = count_distinct("last_seen").alias("polls")
    return merge_spans(
        readings_to_spans(live_readings(arrival_log)), poll_count
    ).select(
        *PASSAGE_KEYS,
        _line_id_column(),
        date_from_epoch(col("service_day")).alias("service_date"),
        "first_seen",
        "first_delay",
        "last_seen",
        "delay",
        "polls",
    )


def readings_to_spans(readings: DataFrame) -> DataFrame:
    """Convert each live reading to a span that starts and ends at its timestamp."""
    return readings.selectExpr(
        *PASSAGE_KEYS,
        "call_timestamp AS first_seen",
        "arrival_delay AS first_delay",
        "call_timestamp AS last_seen",
        "arrival_delay AS delay",
    )


def merge_spans(spans: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge spans into one per passage, from earliest to latest reading, breaking ties by larger delay.

    The merge is idempotent and associative, so duplicate or pre-merged spans give the same result.
    """
    first_seen = F.min("first_seen")
    last_seen = F.max("last_seen")
    first_delay = _encode_time_sort_key(first_seen) - F.min(
        _encode_time_sort_key("first_seen") - col("first_delay")
    )
    last_delay = F.max(
        _encode_time_sort_key("last_seen") + col("delay")
    ) - _encode_time_sort_key(last_seen)
    return spans.groupBy(*PASSAGE_KEYS).agg(
        first_seen.alias("first_seen"),
        first_delay.cast("int").alias("first_delay"),
        last_seen.alias("last_seen"),
        last_delay.cast("int").alias("delay"),
        *extra_aggregates,
    )


def _encode_time_sort_key(timestamp: Column | str) -> Column:
    """Encode a timestamp as a numeric sort key, reserving the low 32 bits for a delay.

    Spark can hash-aggregate these keys, whereas structs would force it to sort the history.
    """
    return unix_micros(timestamp).cast("decimal(19, 0)") * 2**32


def _line_id_column() -> Column:
    return line_of_pattern(col("pattern_id")).alias("line_id")
