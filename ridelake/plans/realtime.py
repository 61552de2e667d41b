"""Batch jobs over the arrival history: punctuality, feed quality and delay prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5

from ridelake.analytics import connections, feed_quality, prediction, punctuality
from ridelake.models.arrivals import polled_clusters
from ridelake.models.passages import live_readings
from ridelake.operators.skew import repartition_small_scan
from ridelake.plans.dataset import Dataset
from ridelake.sources.folders import Folder
from ridelake.sources.warehouse import Warehouse
from ridelake.workspace import pin


def passage_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the poll history to one final delay for each vehicle's passage at a stop."""
    return Dataset(spark, data_dir).passages.drop("first_seen", "first_delay")


def line_punctuality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each line's early, on-time and late passages per day, with mean and median delay."""
    return punctuality.aggregate_daily_by_line(Dataset(spark, data_dir).passages)


def cluster_delay_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail delays per cluster and time band, for weekdays and weekends."""
    return punctuality.aggregate_by_cluster_and_band(Dataset(spark, data_dir).passages)


def line_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a line's delay was unusually high compared with the previous two weeks."""
    return punctuality.flag_anomalous_days(line_punctuality_daily(spark, data_dir))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure headway regularity and vehicle bunching per line and stop."""
    return punctuality.headway_regularity(Dataset(spark, data_dir).passages)


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the line segments where vehicles accumulate delay."""
    data = Dataset(spark, data_dir)
    return punctuality.compute_delay_gain_by_segment(data.passages, sized_by=data.log)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where scheduled transfers between lines are missed because of delays."""
    return connections.missed_connections(Dataset(spark, data_dir).passages)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-line and network-wide delay percentiles over the full history."""
    return punctuality.estimate_delay_quantiles(
        live_readings(Dataset(spark, data_dir).log)
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival forecast error by forecast horizon."""
    return feed_quality.compute_forecast_errors(
        live_readings(Dataset(spark, data_dir).log)
    )


def realtime_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each route's scheduled trips reported, tracked or cancelled in the feed."""
    data = Dataset(spark, data_dir)
    return feed_quality.compute_trip_coverage(data.log, data.trips, data.service_dates)


def realtime_timetable_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stop calls in the realtime feed that do not match the published timetable."""
    data = Dataset(spark, data_dir)
    return feed_quality.find_timetable_mismatches(data.log, data.stop_times)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages per cluster: periods in which every poll failed or was missing."""
    return feed_quality.detect_outages(
        repartition_small_scan(Dataset(spark, data_dir).poll_responses)
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each main-network cluster was polled, to identify those never polled."""
    data = Dataset(spark, data_dir)
    clusters = polled_clusters(data.line_clusters)
    return feed_quality.poll_coverage(
        clusters, repartition_small_scan(data.poll_responses)
    )


def approx_vehicle_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct vehicle runs at each cluster, per week and overall.

    Daily sketches are persisted for each input batch, so incremental runs need only the new rows,
    however late they arrive. A batch is identified by its directory, or by ``batch_name`` if the
    directory is reused across batches. Rerunning a batch overwrites its date partitions, so a growing
    history is not double-counted. Identical batches with different names are deduplicated by digest.
    """
    batch_key = batch_name or Folder(spark, data_dir).uri
    sketches = pin(feed_quality.build_daily_run_sketches(Dataset(spark, data_dir).log))
    batch_sketches = sketches.withColumns(
        {
            "batch": md5(lit(batch_key)),
            "batch_digest": lit(str(sketches.agg(F.sum("digest")).first()[0])),
        }
    )
    warehouse = Warehouse(spark, output_dir)
    all_sketches = warehouse.replace_partitions(
        "summaries.batch_runs", batch_sketches.drop("digest"), "poll_date", "batch"
    )
    return feed_quality.estimate_vehicle_runs(
        all_sketches.dropDuplicates(["batch_digest", "cluster_id", "poll_date"])
    )


def predict_final_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict final delay from the first reported delay, and score the last seven days."""
    return prediction.final_delays(Dataset(spark, data_dir).passages)


def predict_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that a passage is over two minutes late, and score the last seven days."""
    return prediction.late_risk(Dataset(spark, data_dir).passages)
