"""Utilities for detecting data skew and balancing partitions in shuffles and joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ridelake.workspace import pin

# Session config keys and their defaults.
MAX_GROUP_ROWS = "spark.ridelake.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.ridelake.maxBroadcastRows"
MAX_TASK_ROWS = "spark.ridelake.maxTaskRows"
_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 50_000,
    MAX_BROADCAST_ROWS: 500_000,
    MAX_TASK_ROWS: 250_000,
}

_SIZING_BUCKETS = 65_536


def get_row_limit(rows: DataFrame, config_key: str) -> int:
    """Return the row limit for ``config_key`` from the DataFrame's session, or its default."""
    return int(rows.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_required_partitions(rows: DataFrame, size: int) -> int:
    """Return the session's shuffle partition count, increased if needed to fit ``size`` rows."""
    return max(get_shuffle_partitions(rows), _get_task_count(rows, size) or 1)


def share_out(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, using the estimated row count ``size`` to limit rows per partition.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed for hash tables and
    sort buffers. Aggregations and windows on these keys need no further shuffle.
    """
    num_partitions = _get_task_count(rows, size)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def repartition_by_range(rows: DataFrame, size: int, *cols: Column | str) -> DataFrame:
    """Range-partition by ``cols``, choosing the partition count as ``share_out`` does."""
    num_partitions = _get_task_count(rows, size)
    return (
        rows.repartitionByRange(num_partitions, *cols)
        if num_partitions
        else rows.repartitionByRange(*cols)
    )


def _get_task_count(rows: DataFrame, size: int) -> int | None:
    """Return the task count for ``size`` rows, or None to let Spark choose if they fit in one task."""
    num_tasks = math.ceil(size / get_row_limit(rows, MAX_TASK_ROWS))
    return (
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else None
    )


def detect_hot_groups(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> Column | None:
    """Return a predicate matching groups too large for one task, or None if there are none."""
    return measure_groups(rows, keys, limit)[0]


def measure_groups(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> tuple[Column | None, int, int]:
    """Return the hot-group predicate (or None), the total row count and the hot row count.

    The total is reported as 0 if it does not exceed the group row limit.

    Rows are counted per hash bucket, which reads only the key columns and bounds both the shuffle
    and the collected result. A bucket is hot if it exceeds both the limit and four times the average.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_SIZING_BUCKETS})"
    counts_df = rows.selectExpr(f"{bucket_expr} AS bucket").rollup("bucket").count()
    counts = dict(
        counts_df.filter(
            col("count") > (limit or get_row_limit(rows, MAX_GROUP_ROWS))
        ).collect()
    )
    total = counts.pop(None, 0)
    hot = {
        str(bucket): count
        for bucket, count in counts.items()
        if count > 4 * total / _SIZING_BUCKETS
    }
    return (
        expr(f"{bucket_expr} IN ({', '.join(hot)})") if hot else None,
        total,
        sum(hot.values()),
    )


def count_copies(rows: DataFrame, size: int, count_col: str) -> DataFrame:
    """Deduplicate rows and store each row's occurrence count in ``count_col``.

    ``size`` is the estimated input row count, used to limit the rows aggregated per task.
    """
    counts_df = rows.withColumn(count_col, lit(1))
    count_expr = F.sum(count_col).alias(count_col)
    if size > get_row_limit(rows, MAX_TASK_ROWS):
        # Pre-aggregate per input partition so a row's duplicates are not all shuffled to one task.
        partial_keys = [*rows.columns, "_origin"]
        counts_df = share_out(
            counts_df.withColumn("_origin", spark_partition_id()), size, *partial_keys
        )
        counts_df = share_out(
            counts_df.groupBy(*partial_keys).agg(count_expr), size, *rows.columns
        )
    return counts_df.groupBy(*rows.columns).agg(count_expr)


def number_copies(rows: DataFrame, size: int, index_col: str) -> DataFrame:
    """Number each row's occurrences from 1, spreading heavily duplicated rows across partitions."""
    chunk_size = get_row_limit(rows, MAX_GROUP_ROWS) // 10 + 1
    return (
        count_copies(rows, size, "_copies")
        .withColumn("_first", expr(f"explode(sequence(1, _copies, {chunk_size}))"))
        .repartition(get_required_partitions(rows, size), *rows.columns, "_first")
        .withColumn(
            index_col,
            expr(
                f"explode(sequence(_first, least(_first + {chunk_size} - 1, _copies)))"
            ),
        )
        .drop("_copies", "_first")
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a skewed table on its grouping keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A side
    just aggregated by the join keys does not, which would force each hot key into a single task.
    """
    return aggregated_df.hint("rebalance")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit."""
    return broadcast(df) if df.count() <= get_row_limit(df, MAX_BROADCAST_ROWS) else df


def join_with_salting(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: str,
) -> DataFrame:
    """Inner-join ``rows`` to a narrow, materialized ``lookup_df`` that has one row per join key.

    The lookup's ``count_col`` holds each key's row count in ``rows``. Hot keys are split evenly into
    salt buckets by hashing the ``salt_by`` column. At most 65,536 rows are broadcast: the whole lookup
    if it is that small, otherwise its hot keys, each of which covers at least 1/65,536 of all rows.
    """
    num_keys, total_rows = lookup_df.agg(F.count("*"), F.sum(count_col)).first()
    if num_keys <= min(_SIZING_BUCKETS, get_row_limit(rows, MAX_BROADCAST_ROWS)):
        return rows.join(broadcast(lookup_df), list(keys))
    rows_per_salt = max(
        get_row_limit(rows, MAX_GROUP_ROWS), total_rows // _SIZING_BUCKETS
    )
    num_salts = greatest(ceil(col(count_col) / rows_per_salt), lit(1))
    hot_keys_df = lookup_df.filter(num_salts > 1).select(
        *keys, num_salts.alias("_shares")
    )
    salted_df = rows.join(broadcast(hot_keys_df), list(keys), "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), coalesce("_shares", lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_shares", "_salt")


class JoinSide:
    """A join input that is materialized and counted once, then reused across iterations.

    Small tables are broadcast. Larger ones use a shuffle join with skew handling.
    """

    def __init__(self, rows: DataFrame):
        self.rows = pin(rows)
        self._small = self.rows.count() <= get_row_limit(rows, MAX_BROADCAST_ROWS)

    def joined_to(self, state_df: DataFrame, on: Column | list[str] | str) -> DataFrame:
        """Inner-join ``state_df`` to this table."""
        if self._small:
            return state_df.join(broadcast(self.rows), on)
        return prepare_for_skew_join(state_df).join(self.rows, on)
