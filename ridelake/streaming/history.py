"""Streaming ingestion of poll responses into the arrival history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.models import arrivals
from ridelake.sources.database import Database
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.base import build_stream_writer

STREAMED_HISTORY_TABLE = f"streamed.{arrivals.HISTORY_TABLE}"
STREAMED_REJECTS_TABLE = "streamed.rejected_responses"


def start_history_streams(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Append arrivals and rejected responses to their tables, partitioned by poll date.

    Each table has its own query and uses Spark's file sink, whose log makes appends exactly-once.
    """
    outputs = {
        STREAMED_HISTORY_TABLE: arrivals.flatten(responses),
        STREAMED_REJECTS_TABLE: arrivals.rejects(responses),
    }
    return [
        build_stream_writer(
            arrivals.with_poll_date(df),
            f"{warehouse.root}/checkpoints/{name}",
            interval,
        )
        .partitionBy("poll_date")
        .start(warehouse.path(name), format="parquet")
        for name, df in outputs.items()
    ]


def start_database_copy(
    responses: DataFrame,
    warehouse: Warehouse,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Append arrivals to a database. Delivery is at-least-once: a retried batch may write duplicates."""
    writer = build_stream_writer(
        arrivals.flatten(responses), f"{warehouse.root}/checkpoints/database", interval
    )
    return writer.foreachBatch(
        lambda batch_df, _: database.append(arrivals.HISTORY_TABLE, batch_df)
    ).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(5)
            ]
    finally:
        for query in queries:
            query.stop()
