"""Streaming jobs.

Without an ``interval``, a job processes all available data and returns its result. With a trigger
interval such as ``"30 minutes"``, it runs until stopped. Restarting with the same ``output_dir``
resumes from the last checkpoint.

Arrival jobs read from ``realtime_log``, or from ``history_dir`` if given. A file stream treats rewritten
files as new data, so if the log is compacted, point ``history_dir`` at the append-only poll history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.dataset import Dataset
from ridelake.schemas import RAW_TABLE_SCHEMAS
from ridelake.sources.database import Database
from ridelake.sources.tables import stream_table
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming import history
from ridelake.streaming.alerts import DisruptionEpisodes, ForecastRevisions
from ridelake.streaming.delays import CityDelays, LatestDelays, LineDelayWindows
from ridelake.streaming.health import FeedHealth


def stream_realtime_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Append arrivals from incoming poll responses to the history, and quarantine invalid responses."""
    warehouse = Warehouse(spark, output_dir)
    responses = stream_table(spark, data_dir, "realtime_responses")
    queries = history.start_history_streams(responses, warehouse, interval)
    if database:
        queries.append(
            history.start_database_copy(responses, warehouse, database, interval)
        )
    history.await_all(queries)
    return warehouse.read(
        history.STREAMED_HISTORY_TABLE, RAW_TABLE_SCHEMAS["realtime_log"]
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor poll health in 30-minute windows, deduplicating redelivered responses."""
    table = FeedHealth(spark, _root(spark, output_dir, "feed_health"))
    return table.follow(stream_table(spark, data_dir, "realtime_responses"), interval)


def stream_passage_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Upsert each passage's first and latest known delay as readings arrive."""
    table = LatestDelays(spark, _root(spark, output_dir, "latest_delays"))
    return table.follow(
        stream_table(spark, data_dir, "realtime_log", history_dir), interval
    )


def stream_line_delay_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Maintain per-line delay metrics over two-hour windows that slide every 30 minutes."""
    table = LineDelayWindows(spark, _root(spark, output_dir, "line_delay_windows"))
    return table.follow(
        stream_table(spark, data_dir, "realtime_log", history_dir), interval
    )


def stream_city_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Join live arrivals to the stop dimension and maintain hourly delay metrics per city."""
    dim_stop = Dataset(spark, data_dir).known_stops
    table = CityDelays(spark, _root(spark, output_dir, "city_delays"), dim_stop)
    return table.follow(
        stream_table(spark, data_dir, "realtime_log", history_dir), interval
    )


def stream_disruption_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Group delays of over ten minutes on a line into disruption episodes as they are reported."""
    table = DisruptionEpisodes(spark, _root(spark, output_dir, "disruption_episodes"))
    return table.follow(
        stream_table(spark, data_dir, "realtime_log", history_dir), interval
    )


def stream_forecast_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Emit an alert when a vehicle's arrival forecast shifts by two minutes between closely spaced polls."""
    table = ForecastRevisions(spark, _root(spark, output_dir, "forecast_revisions"))
    return table.follow(
        stream_table(spark, data_dir, "realtime_log", history_dir), interval
    )


def _root(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{Warehouse(spark, output_dir).root}/streamed/{name}"
