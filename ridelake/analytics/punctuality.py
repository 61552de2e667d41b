"""Punctuality metrics for observed vehicle runs. Delays are in seconds and include outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lag,
    lit,
    percentile_approx,
    sort_array,
    unix_date,
    when,
)

from ridelake.functions.clocks import time_band
from ridelake.functions.dates import HOUR_SECONDS, is_weekend
from ridelake.lookups import ALL
from ridelake.models.passages import EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS
from ridelake.operators.quantiles import Histogram
from ridelake.operators.sequences import LagFold, scan

_RUN_KEYS = ["pattern_id", "trip_id", "service_day"]


def aggregate_daily_by_line(passages: DataFrame) -> DataFrame:
    """Count early, on-time and late passages and compute mean and median delay per line and day."""
    histogram = Histogram(passages, ["line_id", "service_date"], "delay")
    delay = col("delay")
    on_time_count = histogram.count(
        delay.between(EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS)
    )
    return histogram.summarise(
        passages=histogram.count(),
        early=histogram.count(delay < EARLY_THRESHOLD_SECONDS),
        on_time=on_time_count,
        late=histogram.count(delay > LATE_THRESHOLD_SECONDS),
        on_time_share=on_time_count / histogram.count(),
        mean_delay=histogram.mean(),
        median_delay=histogram.median(),
    )


def aggregate_by_cluster_and_band(passages: DataFrame) -> DataFrame:
    """Compute p50, p90 and maximum delay per cluster and time band, for weekdays and weekends."""
    period_columns = {
        "weekend": is_weekend(col("service_date")),
        "timelaps": time_band(col("scheduled_arrival")),
    }
    histogram = Histogram(
        passages.withColumns(period_columns), ["cluster_id", *period_columns], "delay"
    )
    return histogram.summarise(
        passages=histogram.count(),
        p50_delay=histogram.percentile(50),
        p90_delay=histogram.percentile(90),
        max_delay=histogram.percentile(100),
    )


def flag_anomalous_days(
    daily_stats: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 5,
    threshold_seconds: int = 120,
) -> DataFrame:
    """Flag days when a line's median delay exceeds its trailing median by more than the threshold."""
    line_window = Window.partitionBy("line_id").orderBy(unix_date("service_date"))
    history = sort_array(
        collect_list("median_delay").over(line_window.rangeBetween(-lookback_days, -1))
    )
    median_sql = "(get(history, int((size(history) - 1) / 2)) + get(history, int(size(history) / 2))) / 2"
    return (
        daily_stats.withColumn("history", history)
        .selectExpr(
            "line_id",
            "service_date",
            "median_delay",
            "bigint(size(history)) AS history_days",
            f"if(size(history) >= {min_history_days}, {median_sql}, NULL) AS baseline",
        )
        .withColumn(
            "unusual", col("median_delay") - col("baseline") > threshold_seconds
        )
    )


def headway_regularity(
    passages: DataFrame, max_headway: int = HOUR_SECONDS
) -> DataFrame:
    """Compute deviation from the scheduled headway and count vehicle bunching per line and stop.

    Passages scheduled for the same second are ordered by delay and not paired with each other, so
    each stop and day is aggregated to one row per second before the window sort.
    """
    partition_keys = ["line_id", "stop_id", "service_day"]
    arrival_window = Window.partitionBy(*partition_keys).orderBy("due")
    delay = col("delay").cast("long")
    return (
        passages.groupBy(
            *partition_keys, col("scheduled_arrival").cast("long").alias("due")
        )
        .agg(F.min(delay).alias("first_delay"), F.max(delay).alias("last_delay"))
        .withColumns(
            {
                "planned": col("due") - lag("due").over(arrival_window),
                "deviation": col("first_delay")
                - lag("last_delay").over(arrival_window),
            }
        )
        .filter(col("planned") <= max_headway)
        .groupBy("line_id", "stop_id")
        .agg(
            count("*").alias("pairs"),
            avg("planned").alias("mean_planned_gap"),
            avg(F.abs("deviation")).alias("mean_deviation"),
            expr("count_if(planned + deviation < planned / 2) AS bunched"),
        )
    )


def compute_delay_gain_by_segment(
    passages: DataFrame,
    slow_threshold_seconds: int = 60,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the delay that vehicles accumulate between consecutive observed stops.

    Pass the source history of ``passages`` as ``sized_by`` to measure run sizes more cheaply.
    """
    observations = passages.selectExpr(
        *_RUN_KEYS,
        "scheduled_arrival",
        "stop_id AS to_stop_id",
        "bigint(delay) AS delay",
        "line_id",
    )
    segments = scan(
        observations,
        _RUN_KEYS,
        ["scheduled_arrival", "to_stop_id", "delay"],
        {"from_stop_id": LagFold("to_stop_id"), "from_delay": LagFold("delay")},
        sized_by=sized_by,
    )
    histogram = Histogram(
        segments.dropna(subset="from_stop_id").withColumn(
            "gain", expr("delay - from_delay")
        ),
        ["line_id", "from_stop_id", "to_stop_id"],
        "gain",
    )
    return histogram.summarise(
        runs=histogram.count(),
        mean_gain=histogram.mean(),
        median_gain=histogram.median(),
        slow_runs=histogram.count(col("gain") > slow_threshold_seconds),
    )


def estimate_delay_quantiles(
    readings: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate delay percentiles per line and network-wide using fixed-size, mergeable sketches."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        "arrival_delay", probabilities, int(1 / relative_error)
    )
    return (
        readings.rollup("line_id")
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select(
            when(col("line_id").isNull(), "network").otherwise("line").alias("scope"),
            coalesce("line_id", lit(ALL)).alias("line_id"),
            "readings",
            *(
                get("estimates", i).alias(f"p{percentile}_delay")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
