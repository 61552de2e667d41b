"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task. ``scan`` uses a plain window for groups
that fit in one task. It splits hot groups into ordered blocks, computes a partial aggregate per
block, and combines each block's results with the other blocks' aggregates to get the same values.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    last,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from ridelake.operators.skew import (
    MAX_TASK_ROWS,
    count_copies,
    get_required_partitions,
    measure_groups,
    number_copies,
    get_row_limit,
    share_out,
    repartition_by_range,
)
from ridelake.workspace import pin

# Window frames: preceding rows only, preceding rows plus the current row, or the entire group.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Blocks are hash-partitioned, so the load is balanced only if each task gets many of them.
_BLOCKS_PER_TASK = 50


class Fold(ABC):
    """An aggregate of ``value`` over a window frame that can be computed block by block."""

    def __init__(self, value: Column | str, frame: tuple[int, int] = PRECEDING_FRAME):
        self.value = col(value) if isinstance(value, str) else value
        self.frame = frame

    @abstractmethod
    def aggregate(self, value: Column) -> Column:
        """Apply the aggregate function to ``value``."""

    def combine(self, block_agg: Column, carry_in: Column) -> Column:
        """Merge the within-block aggregate with the aggregate of the preceding blocks."""
        return coalesce(block_agg, carry_in)

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate over an ordered window."""
        return self.aggregate(self.value).over(window.rowsBetween(*self.frame))

    def summary(self, sort_key: Column) -> Column:
        """Aggregate an entire block, whose rows are ordered by ``sort_key``."""
        return self.aggregate(self.value)

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        """Aggregate the summaries of the preceding blocks, or of all blocks for an unbounded frame."""
        frame = UNBOUNDED_FRAME if self.frame == UNBOUNDED_FRAME else PRECEDING_FRAME
        return self.aggregate(summary).over(group_window.rowsBetween(*frame))

    def resume(self, block_window: WindowSpec, carry_in: Column) -> Column:
        """Compute the final result for a block's rows, given the aggregate from ``carry``."""
        return (
            carry_in
            if self.frame == UNBOUNDED_FRAME
            else self.combine(self.over(block_window), carry_in)
        )


class Sum(Fold):
    """The sum over the frame. ``Sum(lit(1), CUMULATIVE_FRAME)`` gives the row number."""

    def aggregate(self, value: Column) -> Column:
        return F.sum(value)

    def combine(self, block_agg: Column, carry_in: Column) -> Column:
        return coalesce(block_agg + carry_in, block_agg, carry_in)


class MinFold(Fold):
    """The minimum non-null value in the frame."""

    def aggregate(self, value: Column) -> Column:
        return F.min(value)

    def combine(self, block_agg: Column, carry_in: Column) -> Column:
        return least(block_agg, carry_in)


class MaxFold(Fold):
    """The maximum non-null value in the frame."""

    def aggregate(self, value: Column) -> Column:
        return F.max(value)

    def combine(self, block_agg: Column, carry_in: Column) -> Column:
        return greatest(block_agg, carry_in)


class LastNonNullFold(Fold):
    """The last non-null value in the frame."""

    def aggregate(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))


class LagFold(Fold):
    """The previous row's value, even if it is null."""

    def __init__(self, value: Column | str):
        super().__init__(value, PRECEDING_FRAME)

    def aggregate(self, value: Column) -> Column:
        return last(value)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def resume(self, block_window: WindowSpec, carry_in: Column) -> Column:
        return when(row_number().over(block_window) == 1, carry_in).otherwise(
            self.over(block_window)
        )


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics reusable across scans: the hot-group predicate, if any, and row counts."""

    is_hot: Column | None
    total: int = 0
    hot_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Eagerly compute the statistics for ``df`` grouped by ``keys``."""
        return cls(*measure_groups(df, keys))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *passes: Mapping[str, Fold],
    distinct: bool = False,
    sized_by: DataFrame | GroupSizes | None = None,
) -> DataFrame:
    """Add a column for each fold, partitioned by ``keys`` and ordered by ``order_by``.

    A pass may reference columns from earlier passes. The order of ties is non-deterministic.
    With ``distinct``, rows are deduplicated first, within the same shuffle.

    Group sizes are computed eagerly from ``df``, or taken from ``sized_by``: either a DataFrame that
    is cheaper to read and whose groups are at least as large, or its precomputed ``GroupSizes``.
    The partition count scales with the row count, so memory per task does not grow with the table.
    """
    sizes = df if sized_by is None else sized_by
    sizes = sizes if isinstance(sizes, GroupSizes) else GroupSizes.of(sizes, keys)
    is_hot = sizes.is_hot
    regular_df = df if is_hot is None else df.filter(~is_hot)
    if distinct or sizes.total > get_row_limit(df, MAX_TASK_ROWS):
        regular_df = share_out(regular_df, sizes.total, *keys)
    if distinct:
        regular_df = regular_df.distinct()
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for folds in passes:
        regular_df = regular_df.withColumns(
            {name: fold.over(window) for name, fold in folds.items()}
        )
    if is_hot is None:
        return regular_df

    hot_df = df.filter(is_hot)
    num_rows = sizes.hot_rows
    hot_df = (
        count_copies(hot_df, num_rows, "_copy").drop("_copy")
        if distinct
        else number_copies(hot_df, num_rows, "_copy")
    )
    blocks = _split_into_blocks(hot_df, num_rows, keys, order_by)
    for folds in passes:
        blocks = _scan_blocks(blocks, folds)
    return regular_df.union(blocks.select(*regular_df.columns))


def _split_into_blocks(
    df: DataFrame, num_rows: int, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Rows are unique, so the row hash lets range boundaries split ties in the sort order. The
    # boundaries are sampled, so the blocks must be materialised before they are read more than once.
    sorted_df = (
        repartition_by_range(df, num_rows, *keys, *order_by, xxhash64(*df.columns))
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    row_limit = get_row_limit(df, MAX_TASK_ROWS)
    # Block size grows with the task count, so all of a group's block summaries still fit in one task.
    block_id = expr(
        f"_place div {row_limit // _BLOCKS_PER_TASK + num_rows // row_limit + 1}"
    )
    blocks = pin(sorted_df).withColumns({"_group": struct(*keys), "_block": block_id})
    return (
        blocks.repartition(get_required_partitions(df, num_rows), "_group", "_block")
        if num_rows > row_limit
        else blocks
    )


def _scan_blocks(blocks: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    group_window = Window.partitionBy("_group").orderBy("_block")
    carry_in_df = (
        blocks.groupBy("_group", "_block")
        .agg(*(fold.summary(col("_place")).alias(name) for name, fold in folds.items()))
        .withColumns(
            {name: fold.carry(col(name), group_window) for name, fold in folds.items()}
        )
    )
    block_window = Window.partitionBy("_group", "_block").orderBy("_place")
    return blocks.join(carry_in_df, ["_group", "_block"]).withColumns(
        {name: fold.resume(block_window, col(name)) for name, fold in folds.items()}
    )
