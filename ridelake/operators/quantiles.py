"""Exact order statistics for integer measures, such as delays in seconds.

Groups are first aggregated to one row per distinct value, so the amount of data each task sorts
depends on the range of the measure rather than the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


class Histogram:
    """The distribution of ``value_col``, grouped by ``keys``.

    The methods build aggregate columns to pass to ``summarise``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], value_col: str):
        self._keys = keys
        self._value = col(value_col)
        window = Window.partitionBy(*keys).orderBy(value_col)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self._bins = (
            rows.groupBy(*keys, value_col)
            .agg(F.count("*").alias("_rows"))
            .withColumns(
                {
                    "_upto": F.sum("_rows").over(cumulative_window),
                    "_all": F.sum("_rows").over(full_window),
                }
            )
        )

    def summarise(self, **measures: Column) -> DataFrame:
        """Return one row per group with the named measures."""
        agg_cols = (measure.alias(name) for name, measure in measures.items())
        return self._bins.groupBy(*self._keys).agg(*agg_cols)

    def count(self, condition: Column | None = None) -> Column:
        """Count all rows, or only those whose value satisfies ``condition``."""
        return F.sum(
            "_rows" if condition is None else when(condition, col("_rows")).otherwise(0)
        )

    def mean(self) -> Column:
        """Return the mean value."""
        return F.sum(self._value.cast("double") * col("_rows")) / self.count()

    def median(self) -> Column:
        """Return the median, averaging the two middle values when the row count is even."""
        upper_median = F.min(when(2 * col("_upto") > col("_all"), self._value))
        return (self.percentile(50).cast("double") + upper_median) / 2

    def percentile(self, percent: int) -> Column:
        """Return the nearest-rank percentile: the value at ascending rank ``ceil(n * percent / 100)``."""
        return F.min(when(100 * col("_upto") >= percent * col("_all"), self._value))
