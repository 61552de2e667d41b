"""Feed polling health metrics in 30-minute tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from ridelake.functions.dates import HALF_HOUR_SECONDS, floor_time
from ridelake.functions.ids import network_code
from ridelake.functions.values import null_to_zero
from ridelake.models import arrivals
from ridelake.streaming.base import (
    IncrementalTable,
    to_epoch_day,
    collect_partition_values,
)


class FeedHealth(IncrementalTable):
    """Response, failure and route counts per 30-minute window and network.

    A redelivered response keeps its original poll time, so however late it arrives, deduplication
    only needs to scan that day's partition of the ``seen`` table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._seen = self._open(
            "seen",
            "response_id bigint, window_start timestamp, network string, routes int",
        )
        self.table = self._open(
            "table",
            """window_start timestamp, network string, responses bigint, failed bigint,
            empty_responses bigint, routes bigint""",
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "response_id",
            floor_time(col("call_timestamp"), HALF_HOUR_SECONDS).alias("window_start"),
            coalesce(network_code(col("request_key")), lit("NONE")).alias("network"),
            arrivals.route_count().alias("routes"),
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        partition_expr = to_epoch_day("window_start")
        affected_days = collect_partition_values(updates_df, partition_expr)
        new_responses = updates_df.join(
            self._seen.read(affected_days), "response_id", "anti"
        )
        self._seen.commit(new_responses, partition_expr, version=batch_id)
        counts = (
            self._seen.read(affected_days)
            .groupBy("window_start", "network")
            .agg(
                count("*").alias("responses"),
                count_if(col("routes").isNull()).alias("failed"),
                count_if(col("routes") == 0).alias("empty_responses"),
                null_to_zero(F.sum("routes")).alias("routes"),
            )
        )
        self.table.commit(counts, partition_expr, affected_days, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
