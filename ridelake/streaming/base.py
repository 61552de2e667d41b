"""Trigger configuration and incremental table base classes for the streaming jobs.

Rows can arrive days late and must still be counted, so no watermark could safely evict Spark's
built-in state. State is stored in day-partitioned tables instead. Each micro-batch reads and
rewrites only the affected partitions, so its cost does not grow with the history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridelake.functions.dates import DAY_SECONDS, period_number
from ridelake.sources.versioned import VersionedTable

POLL_INTERVAL = "30 minutes"


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def to_epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp column to UTC days since the epoch, for use as a partition value."""
    return period_number(col(timestamp_col), DAY_SECONDS)


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct day partition values of ``df`` to the driver."""
    return {day for (day,) in df.select(partition_expr).distinct().collect()}


class IncrementalTable(ABC):
    """A table under ``root`` updated from a stream, with exactly-once semantics across restarts.

    Commits are versioned by batch ID so that replayed batches are detected. The checkpoint is
    stored in the same directory because it and the table are only valid together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream. Runs in the streaming query, allowing pushdown to the scan."""

    @abstractmethod
    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate or deduplicate a micro-batch without reading the stored state."""

    @abstractmethod
    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge the output of ``condense`` into the stored state and commit it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest committed batch."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the rows returned by ``select``."""
        updates_df = self.condense(batch_df).persist()
        try:
            self.merge(updates_df, batch_id)
        finally:
            updates_df.unpersist()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query in the background."""
        writer = build_stream_writer(
            self.select(stream_df), f"{self._root}/checkpoint", interval
        )
        return writer.foreachBatch(self.absorb).start()

    def follow(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Run the streaming query until it terminates and return the result."""
        self.start(stream_df, interval).awaitTermination()
        return self.read()

    def _open(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._root}/{name}", schema)


class RunningAggregate(IncrementalTable):
    """An incremental table that merges stored and new rows with a single aggregation."""

    schema: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self._open("table", self.schema)

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate rows that have the table's schema into one row per key."""

    @abstractmethod
    def partition(self) -> Column:
        """Return the expression that maps a key to its day partition."""

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        stored_days = self.table.partitions
        affected_days = (
            stored_days & collect_partition_values(updates_df, self.partition())
            if stored_days
            else set()
        )
        if affected_days:
            updates_df = self.combine(
                updates_df.unionByName(self.table.read(affected_days))
            )
        self.table.commit(updates_df, self.partition(), affected_days, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
