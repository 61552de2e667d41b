"""Data quality: key checks and column profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    when,
)

from ridelake.functions.values import null_to_zero, sql_literal
from ridelake.operators.merge import union_labelled

KEY_TESTS = ("unique", "not_null")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return ``test_name``, ``key_value`` and ``row_count`` for each duplicate or null key."""
    is_null_key = col("key_value").isNull()
    return (
        df.groupBy(col(key).cast("string").alias("key_value"))
        .agg(count("*").alias("row_count"))
        .filter(is_null_key | (col("row_count") > 1))
        .select(
            when(is_null_key, "not_null").otherwise("unique").alias("test_name"), "*"
        )
    )


def summarise_key_tests(violations: DataFrame) -> DataFrame:
    """Return one row per key test with its ``test_name``, ``failures`` count and ``passed`` flag."""
    failure_counts = {test: count_if(col("test_name") == test) for test in KEY_TESTS}
    failure_map = map_from_arrays(
        lit(list(failure_counts)), array(*failure_counts.values())
    )
    return (
        violations.agg(failure_map.alias("tally"))
        .select(explode("tally").alias("test_name", "failures"))
        .withColumn("passed", col("failures") == 0)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and total string length for each table's columns.

    All columns share one aggregation, and duplicate values are combined map-side before the shuffle.
    """
    column_keys = ["table_name", "column_name"]
    metrics = (
        union_labelled(
            "table_name", {name: _unpivot_as_strings(df) for name, df in tables.items()}
        )
        .groupBy(*column_keys, "value")
        .count()
        .groupBy(*column_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(length("value") * col("count")).alias("total_chars"),
        )
    )
    # Left join from the schemas so that columns of empty tables still appear in the profile.
    column_types = union_labelled(
        "table_name", {name: _get_column_types(df) for name, df in tables.items()}
    )
    return column_types.join(metrics, column_keys, "left").select(
        *column_keys,
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("data_type") == "string", null_to_zero("total_chars")).alias(
            "total_chars"
        ),
    )


def _unpivot_as_strings(df: DataFrame) -> DataFrame:
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    return string_df.unpivot([], df.columns, "column_name", "value")


def _get_column_types(df: DataFrame) -> DataFrame:
    values_sql = ", ".join(
        f"({sql_literal(name)}, {sql_literal(dtype)})" for name, dtype in df.dtypes
    )
    return df.sparkSession.sql(f"VALUES {values_sql}").toDF("column_name", "data_type")
