"""Completeness and accuracy metrics for the real-time feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from ridelake.functions import dates as times
from ridelake.functions.dates import HALF_HOUR_SECONDS
from ridelake.functions.ids import without_network
from ridelake.functions.values import first_match
from ridelake.lookups import ALL
from ridelake.models import arrivals, timetable
from ridelake.models.passages import PASSAGE_KEYS
from ridelake.operators.sequences import PRECEDING_FRAME, UNBOUNDED_FRAME, MaxFold, scan
from ridelake.operators.skew import prepare_for_skew_join

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_forecast_errors(
    readings: DataFrame, step_minutes: int = 10, max_minutes: int = 90
) -> DataFrame:
    """Compute the error of predicted delays against the final delay, by line and forecast horizon."""
    folds = {
        "final": MaxFold(struct("call_timestamp", "arrival_delay"), UNBOUNDED_FRAME)
    }
    actual_arrival = expr("service_day + scheduled_arrival + final.arrival_delay")
    horizon = actual_arrival - times.period_number(col("call_timestamp"), 1)
    horizon_minutes = least(
        floor(horizon / (60 * step_minutes)) * step_minutes, lit(max_minutes)
    )
    return (
        scan(readings, PASSAGE_KEYS, ["call_timestamp"], folds, distinct=True)
        .filter(expr("call_timestamp < final.call_timestamp") & (horizon >= 0))
        .withColumn("error", expr("bigint(arrival_delay) - final.arrival_delay"))
        .groupBy("line_id", horizon_minutes.cast("int").alias("horizon_minutes"))
        .agg(
            count("*").alias("readings"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mean_abs_error"),
            count_if(F.abs("error") <= 60).alias("within_minute"),
        )
    )


def compute_trip_coverage(
    log: DataFrame, trips: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count the scheduled trips seen, tracked and cancelled in the feed, per route and polled day."""
    route_day_keys = ["route_id", "service_date"]
    observations = log.dropna(subset=["trip_id", "service_day"]).withColumns(
        {
            "trip_id": without_network(col("trip_id")),
            "service_date": times.date_from_epoch(col("service_day")),
        }
    )
    scheduled_counts = (
        trips.groupBy("route_id", "service_id")
        .count()
        .join(
            dates.join(observations.select("service_date").distinct(), "service_date"),
            "service_id",
        )
        .groupBy(*route_day_keys)
        .agg(F.sum("count").alias("scheduled_trips"))
    )
    observed_counts = (
        observations.groupBy("trip_id", "service_date")
        .agg(
            bool_or("realtime").alias("tracked"),
            bool_or(col("realtime_state") == "CANCELED").alias("cancelled"),
        )
        .join(trips, "trip_id")
        .join(dates, ["service_id", "service_date"], "semi")
        .groupBy(*route_day_keys)
        .agg(
            count("*").alias("seen_trips"),
            count_if("tracked").alias("tracked_trips"),
            count_if("cancelled").alias("cancelled_trips"),
        )
    )
    counts = scheduled_counts.join(observed_counts, route_day_keys, "left").fillna(0)
    return counts.withColumn("coverage", col("tracked_trips") / col("scheduled_trips"))


def find_timetable_mismatches(log: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the feed's stop times that do not match the published timetable, with a reason for each."""
    stop_time_keys = ["trip_id", "stop_id", "scheduled_arrival"]
    observed = (
        log.dropna(subset=stop_time_keys)
        .groupBy(*stop_time_keys)
        .agg(count("*").alias("sightings"), F.min("call_timestamp").alias("first_seen"))
        .withColumns(
            {
                "trip": without_network(col("trip_id")),
                "stop": without_network(col("stop_id")),
            }
        )
    )
    published = timetable.parse_stop_times(stop_times).withColumnsRenamed(
        {"trip_id": "trip", "stop_code": "stop"}
    )
    # The set of distinct times is bounded, regardless of how many rows share a trip and stop.
    scheduled_times = published.groupBy("trip", "stop").agg(
        collect_set("arrival").alias("times")
    )
    known_trips = published.groupBy("trip").agg(count("*").alias("calls"))
    reasons = {
        "unknown_trip": col("calls").isNull(),
        "unknown_stop": col("times").isNull(),
        "untimed": size("times") == 0,
        "other_time": ~array_contains("times", col("scheduled_arrival")),
    }
    return (
        observed.join(scheduled_times, ["trip", "stop"], "left")
        .join(prepare_for_skew_join(known_trips), "trip", "left")
        .select(
            *stop_time_keys,
            first_match(reasons).alias("reason"),
            "sightings",
            "first_seen",
        )
        .dropna(subset="reason")
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find consecutive half-hour slots in which a cluster's polls all failed or were missing.

    Only slots with a response are sorted; missing slots are inferred from the gaps. An outage starts
    after a successful slot and lasts until the next successful slot or the end of the data.
    """
    slots = (
        responses.dropna(subset="request_key")
        .groupBy(
            col("request_key").alias("cluster_id"),
            times.period_number(col("call_timestamp"), HALF_HOUR_SECONDS).alias("slot"),
        )
        .agg(
            count_distinct("response_id").alias("responses"),
            bool_or(arrivals.route_count().isNotNull()).alias("good"),
        )
    )
    cluster_window = Window.partitionBy("cluster_id").orderBy("slot")
    slot_after_success = expr("max(if(good, slot + 1, NULL))").over(
        cluster_window.rowsBetween(*PRECEDING_FRAME)
    )
    half_hours = col("until") - col("since")
    return (
        slots.withColumn(
            "since", coalesce(slot_after_success, F.min("slot").over(cluster_window))
        )
        .groupBy("cluster_id", "since")
        .agg(
            expr("max(if(good, slot, slot + 1)) AS until"),
            expr("count_if(NOT good) AS failed_slots"),
            expr("sum(if(good, 0, responses)) AS failed_responses"),
            bool_or("good").alias("recovered"),
        )
        .filter(half_hours > 0)
        .select(
            "cluster_id",
            times.period_start(col("since"), HALF_HOUR_SECONDS).alias("outage_start"),
            times.period_start(col("until"), HALF_HOUR_SECONDS).alias("outage_end"),
            half_hours.alias("half_hours"),
            (half_hours - col("failed_slots")).alias("missed_polls"),
            "failed_responses",
            "recovered",
        )
    )


def poll_coverage(clusters: DataFrame, responses: DataFrame) -> DataFrame:
    """Return response counts and the last successful poll time for each cluster that should be polled."""
    is_successful = col("routes").isNotNull()
    poll_stats = (
        responses.withColumn("routes", arrivals.route_count())
        .select("request_key", "response_id", "call_timestamp", "routes")
        .distinct()
        .groupBy("request_key")
        .agg(
            count("*").alias("responses"),
            count_if(is_successful).alias("good_responses"),
            F.max(when(is_successful, col("call_timestamp"))).alias("last_good_poll"),
        )
    )
    coverage = clusters.join(poll_stats, "request_key", "left").fillna(0)
    return coverage.withColumnRenamed("request_key", "cluster_id")


def build_daily_run_sketches(log: DataFrame) -> DataFrame:
    """Count ``sightings`` and build a HyperLogLog ``sketch`` of vehicle runs per cluster and poll date.

    ``digest`` is an order-independent checksum: the sum of the observation hashes.
    """
    run_key = concat_ws(":", "service_day", "trip_id")
    return (
        arrivals.with_poll_date(log.dropna(subset=["service_day", "trip_id"]))
        .groupBy("cluster_id", "poll_date")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg(run_key, _SKETCH_PRECISION).alias("sketch"),
            F.sum(
                xxhash64("cluster_id", "call_timestamp", run_key).cast("decimal(20, 0)")
            ).alias("digest"),
        )
    )


def estimate_vehicle_runs(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct vehicle runs per cluster, by ISO week and overall."""
    periods = explode(array(times.iso_week(col("poll_date")), lit(ALL)))
    return (
        sketches.withColumn("period", periods)
        .groupBy("cluster_id", "period")
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_runs"),
        )
    )
