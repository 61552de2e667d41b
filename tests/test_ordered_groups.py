"""Test running aggregates and order statistics, with and without splitting large groups."""

import math
import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from ridelake.operators.quantiles import Histogram
from ridelake.operators.sequences import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    MaxFold,
    LastNonNullFold,
    MinFold,
    LagFold,
    Sum,
    scan,
)
from ridelake.operators.skew import (
    MAX_GROUP_ROWS,
    MAX_TASK_ROWS,
    detect_hot_groups,
    prepare_for_skew_join,
)
from ridelake.operators.skew import join_with_salting
from tests.support import assert_rows_equal, executed_stages, collect_rows, settings


def make_skewed_rows():
    """Generate small groups, a large group with many nulls, a null key and a heavily duplicated row."""
    rng = random.Random(1)
    group_sizes = {
        "long": 300,
        None: 40,
        **{f"short {size}": size for size in range(1, 9)},
    }
    rows = [
        (key, step * 3, rng.choice([None, None, rng.randint(-50, 50)]))
        for key, size in group_sizes.items()
        for step in range(size)
    ]
    return rows + [("copied", 1, 7)] * 200 + [("copied", 2, None)]


def expected_scan(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        group = list(group)
        values = [value for _, _, value in group]
        for i, row in enumerate(group):
            preceding_non_null = [value for value in values[:i] if value is not None]
            yield (
                *row,
                values[i - 1] if i else None,
                preceding_non_null[-1] if preceding_non_null else None,
                min(preceding_non_null, default=None),
                max((value for value in values if value is not None), default=None),
                i + 1,
                sum(preceding_non_null) if preceding_non_null else None,
                len(group),
                len(group),
            )


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("limit", [5, 1000])
def test_scan_results_are_independent_of_group_splitting(spark, limit, distinct):
    rows = make_skewed_rows()
    folds = {
        "previous": LagFold("value"),
        "known": LastNonNullFold("value"),
        "least": MinFold("value", PRECEDING_FRAME),
        "greatest": MaxFold("value", UNBOUNDED_FRAME),
        "number": Sum(lit(1), CUMULATIVE_FRAME),
        "so_far": Sum("value", PRECEDING_FRAME),
        "rows": Sum(lit(1), UNBOUNDED_FRAME),
    }
    df = spark.createDataFrame(rows, "key string, step int, value int")
    with settings(
        spark,
        {MAX_GROUP_ROWS: limit, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        second_pass = {"size": MaxFold("number", UNBOUNDED_FRAME)}
        result_df = scan(df, ["key"], ["step"], folds, second_pass, distinct=distinct)
        assert_rows_equal(result_df, expected_scan(set(rows) if distinct else rows))


def test_hot_group_is_distributed_across_tasks(spark):
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id < 3000, -1, id) AS key", "id"
    )
    conf = {
        MAX_GROUP_ROWS: 100,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        assert 3000 <= df.filter(detect_hot_groups(df, ["key"])).count() < 3010
        assert detect_hot_groups(df, ["id"]) is None
        result_df = scan(df, ["key"], ["id"], {"previous": LagFold("id")})
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            F.count("previous").alias("rows")
        )
        assert partition_counts_df.agg(F.max("rows")).first()[0] < 600


@pytest.mark.parametrize("distinct", [False, True])
def test_task_count_scales_with_hot_group_size(spark, distinct):
    rows = make_skewed_rows() + [
        ("longest", step, step % 7 or None) for step in range(4000)
    ]
    folds = {
        "previous": LagFold("value"),
        "known": LastNonNullFold("value"),
        "least": MinFold("value", PRECEDING_FRAME),
        "greatest": MaxFold("value", UNBOUNDED_FRAME),
        "number": Sum(lit(1), CUMULATIVE_FRAME),
        "so_far": Sum("value", PRECEDING_FRAME),
        "rows": Sum(lit(1), UNBOUNDED_FRAME),
    }
    df = spark.createDataFrame(rows, "key string, step int, value int")
    with settings(spark, {MAX_GROUP_ROWS: 5, MAX_TASK_ROWS: 550}), executed_stages(
        spark
    ) as stages:
        second_pass = {"size": MaxFold("number", UNBOUNDED_FRAME)}
        result_df = scan(df, ["key"], ["step"], folds, second_pass, distinct=distinct)
        assert_rows_equal(result_df, expected_scan(set(rows) if distinct else rows))
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 550


def test_duplicates_from_one_input_partition_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "sign(id + 1) AS key", "sign(id + 1) AS step"
    )
    with settings(
        spark,
        {MAX_GROUP_ROWS: 100, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        result_df = scan(
            duplicates_df, ["key"], ["step"], {"previous": LagFold("step")}
        )
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            F.count("previous")
        )
        counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 2999 and max(counts) < 1500


def test_prepare_for_skew_join_enables_aqe_skew_join_on_aggregated_lookup(
    spark, capsys
):
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id)"
    )
    lookup_df = spark.range(30_000).selectExpr("id div 2 AS key").groupBy("key").count()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, conf):
        joined_df = facts_df.join(prepare_for_skew_join(lookup_df), "key", "left")
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_histogram_statistics_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-5, 20) for _ in range(size)]
        for size in (1, 2, 9, 10, 30, 500)
    }
    groups[0] = [2**31 - 1, 2**31 - 2]
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram = Histogram(
        spark.createDataFrame(rows, "key int, value int"), ["key"], "value"
    )
    result_df = histogram.summarise(
        negative=histogram.count(col("value") < 0),
        mean=histogram.mean(),
        median=histogram.median(),
        p90=histogram.percentile(90),
    )
    expected = [
        (
            key,
            sum(value < 0 for value in values),
            statistics.fmean(values),
            float(statistics.median(values)),
            sorted(values)[math.ceil(9 * len(values) / 10) - 1],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(result_df, expected)


def test_salted_join_distributes_hot_key_across_tasks(spark, tight_limits):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_with_salting(
            df, df.groupBy("key").count(), ["key"], "count", "id"
        )
        actual = collect_rows(joined_df.select("id", "count", spark_partition_id()))
    assert_rows_equal(
        [row[:2] for row in actual], [(i, 2000 if i < 2000 else 1) for i in range(3000)]
    )
    assert max(Counter(row[2] for row in actual).values()) < 1000
