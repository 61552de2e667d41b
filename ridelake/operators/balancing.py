"""Iterative proportional fitting of many sparse matrices at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from ridelake.operators.graphs import STEPS_PER_CHECKPOINT
from ridelake.operators.skew import detect_hot_groups
from ridelake.workspace import pin

_CELLS_PER_BATCH = 20_000


def balance_matrices(
    cells: DataFrame, keys: Sequence[str], iterations: int
) -> DataFrame:
    """Add a ``balanced`` column by scaling rows, then columns, to their targets ``iterations`` times.

    ``cells`` must contain the ``keys`` identifying each matrix, ``row``, ``col``, a positive
    ``value``, ``row_target`` and ``col_target``. A row or column that sums to 0 stays 0.

    Matrices that fit in one task are balanced in memory after a single shuffle. Larger ones use joins.
    """
    if iterations < 1:
        raise ValueError("Balancing takes at least one iteration")
    cells = pin(cells)
    is_large = detect_hot_groups(cells, keys)
    if is_large is None:
        return _balance_in_batches(cells, keys, iterations)
    small_balanced = _balance_in_batches(cells.where(~is_large), keys, iterations)
    return small_balanced.unionByName(
        _balance_by_joins(pin(cells.where(is_large)), keys, iterations)
    )


def _balance_in_batches(
    cells: DataFrame, keys: Sequence[str], iterations: int
) -> DataFrame:
    """Hash-partition matrices into batches of a target size and scale each batch as one array."""

    def balance_batch(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch["value"].to_numpy()
        axes = [
            (
                batch.groupby([*keys, axis]).ngroup().to_numpy(),
                batch[f"{axis}_target"].to_numpy(),
            )
            for axis in ("row", "col")
        ]
        for group_ids, targets in axes * iterations:
            sums = np.bincount(group_ids, values)[group_ids]
            values = targets * np.divide(
                values, sums, out=np.zeros_like(sums), where=sums > 0
            )
        return batch.drop(columns="batch").assign(balanced=values)

    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    num_batches = lit(max(parallelism, cells.count() // _CELLS_PER_BATCH))
    batched_cells = cells.withColumn("batch", pmod(xxhash64(*keys), num_batches))
    schema = StructType([*cells.schema, StructField("balanced", DoubleType())])
    return batched_cells.groupBy("batch").applyInPandas(balance_batch, schema)


def _balance_by_joins(
    cells: DataFrame, keys: Sequence[str], iterations: int
) -> DataFrame:
    """Iteratively fit row and column scaling factors, applying them to the cells only at the end."""

    def update_factors(
        axis: str, other_axis: str, other_factors: DataFrame
    ) -> DataFrame:
        factor_sql = f"try_divide(max({axis}_target), sum(value * {other_axis}_factor))"
        return (
            cells.join(other_factors, [*keys, other_axis])
            .groupBy(*keys, axis)
            .agg(expr(f"coalesce({factor_sql}, 0) AS {axis}_factor"))
        )

    col_factors = cells.select(*keys, "col", lit(1.0).alias("col_factor")).distinct()
    for remaining in reversed(range(iterations)):
        row_factors = update_factors("row", "col", col_factors)
        if 2 * remaining % STEPS_PER_CHECKPOINT == 0:
            row_factors = pin(row_factors)
        col_factors = update_factors("col", "row", row_factors)
    return (
        cells.join(row_factors, [*keys, "row"])
        .join(col_factors, [*keys, "col"])
        .select(*cells.columns, expr("value * row_factor * col_factor AS balanced"))
    )
