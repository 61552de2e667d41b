"""Data quality checks to run on a timetable feed before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from ridelake.functions.values import all_matches
from ridelake.models import timetable
from ridelake.operators.sequences import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    MaxFold,
    LastNonNullFold,
    MinFold,
    Sum,
    scan,
)
from ridelake.workspace import pin

# The violation condition for each rule. Trip-level violations are reported on the trip's first call.
_VALIDATION_RULES = {
    "malformed_time": "malformed",
    "untimed_end": "untimed AND stop_sequence IN (first_call, last_call)",
    "leaves_before_arrival": "departure < arrival",
    "goes_back": "arrival < last_departure",
    "unknown_stop": "unknown_stop IS NOT NULL",
    "unknown_trip": "known_trip IS NULL AND stop_sequence = first_call",
    "single_call": "first_call = last_call",
}


def find_violations(
    stop_times: DataFrame, trips: DataFrame, line_stops: DataFrame
) -> DataFrame:
    """Return one row per call and violated ``rule``."""
    calls = timetable.parse_stop_times(stop_times).selectExpr(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "stop_code",
        "arrival",
        "departure",
        "arrival_time IS NULL OR departure_time IS NULL AS untimed",
        """arrival_time IS NOT NULL AND arrival IS NULL
            OR departure_time IS NOT NULL AND departure IS NULL AS malformed""",
    )
    enriched_calls = timetable.scan_trips(
        calls,
        first_call=MinFold("stop_sequence", UNBOUNDED_FRAME),
        last_call=MaxFold("stop_sequence", UNBOUNDED_FRAME),
        last_departure=LastNonNullFold("departure"),
    )
    # Materialise the unknown stops so that, if there are few, the join avoids re-sorting the calls.
    stop_codes = calls.select(col("stop_code").alias("code")).distinct()
    unknown_stops = pin(
        stop_codes.join(line_stops, "code", "anti").withColumn(
            "unknown_stop", lit(True)
        )
    )
    violated_rules = all_matches(
        {name: expr(condition) for name, condition in _VALIDATION_RULES.items()}
    )
    return (
        enriched_calls.join(
            trips.selectExpr("trip_id", "true AS known_trip"), "trip_id", "left"
        )
        .join(unknown_stops, expr("stop_code <=> code"), "left")
        .select(
            "trip_id", "stop_sequence", explode(violated_rules).alias("rule"), "stop_id"
        )
    )


def extract_stop_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Rank each route's distinct stop sequences by descending trip count and count duplicate trips.

    A trip's distinct calls are collected into one row because its whole pattern is one output value.
    """
    call_struct = struct("stop_sequence", "stop_code", "arrival_time", "departure_time")
    trip_calls = (
        timetable.parse_stop_times(stop_times)
        .groupBy("trip_id")
        .agg(sort_array(collect_set(call_struct)).alias("calls"))
        .join(trips, "trip_id")
    )
    patterns = trip_calls.groupBy(
        "route_id",
        array_join("calls.stop_code", ">").alias("stop_codes"),
        size("calls").alias("stop_count"),
    ).agg(
        count("*").alias("trip_count"),
        expr(
            """count(*) - count(DISTINCT service_id, calls.arrival_time, calls.departure_time)
                AS duplicate_trips"""
        ),
        F.min("trip_id").alias("first_trip_id"),
    )
    rank_order = [desc("trip_count"), "first_trip_id"]
    rank_folds = {"number": Sum(lit(1), CUMULATIVE_FRAME)}
    return scan(
        patterns, ["route_id"], rank_order, rank_folds, sized_by=trips
    ).selectExpr("route_id", "int(number) AS pattern_rank", *patterns.columns[1:])
