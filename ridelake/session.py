"""Spark session configuration tuned for the jobs. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows are often exploded into dates or cells, so small partitions still justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Reuse generated code across the steps of iterative jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ridelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are set by the deployment."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
