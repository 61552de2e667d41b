"""Missed connections are counted exactly, with few shuffled rows per passage."""

import random
from collections import defaultdict
from datetime import datetime

import pytest

from ridelake.analytics.connections import missed_connections
from ridelake.operators.skew import MAX_GROUP_ROWS
from ridelake.plans import realtime
from ridelake.plans.sql import build_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_stages,
    settings,
    write_tables,
)

PASSAGE_SCHEMA = "cluster_id string, service_day bigint, line_id string, scheduled_arrival int, delay int"


def brute_force_missed_connections(passages, min_wait=120, max_wait=600):
    flags_by_cluster_line = defaultdict(list)
    for *join_key, line, scheduled, delay in passages:
        missed_flags = [
            other_scheduled + other_delay - scheduled - delay < min_wait
            for *other_key, other_line, other_scheduled, other_delay in passages
            if other_key == join_key
            and other_line != line
            and min_wait <= other_scheduled - scheduled <= max_wait
        ]
        if missed_flags:
            flags_by_cluster_line[join_key[0], line].append(missed_flags)
    for key, arrivals in flags_by_cluster_line.items():
        num_connections = sum(map(len, arrivals))
        num_missed = sum(map(sum, arrivals))
        yield *key, len(arrivals), sum(
            map(any, arrivals)
        ), num_connections, num_missed, num_missed / num_connections


def test_each_passage_is_shuffled_about_once(spark):
    passages = [("C", 0, f"L{i % 3}", 37 * i, i * 53 % 400) for i in range(600)]
    with executed_stages(spark) as stages:
        assert_rows_equal(
            missed_connections(spark.createDataFrame(passages, PASSAGE_SCHEMA)),
            brute_force_missed_connections(passages),
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(passages)


def test_only_skewed_time_ranges_are_partitioned_by_block(spark):
    sparse_rows = [("C", 0, f"L{i % 3}", 97 * i, i * 53 % 400) for i in range(1000)]
    dense_rows = [("H", 0, f"L{i % 3}", 700 + 7 * i, i * 53 % 400) for i in range(100)]
    with settings(spark, {MAX_GROUP_ROWS: 1000}), executed_stages(spark) as stages:
        result_df = missed_connections(
            spark.createDataFrame(sparse_rows + dense_rows, PASSAGE_SCHEMA)
        )
        assert_rows_equal(
            result_df, brute_force_missed_connections(sparse_rows + dense_rows)
        )
    block_shuffle_records = max(
        stage.shuffleWriteRecords() for stage in stages if stage.shuffleReadRecords()
    )
    assert 5 * len(dense_rows) < block_shuffle_records < 20 * len(dense_rows)


@pytest.mark.parametrize("group_rows", [1, 1000, 50_000])
@pytest.mark.parametrize("waits", [(120, 600), (0, 63), (300, 300), (-60, 60)])
def test_counts_handle_ties_duplicates_null_keys_and_extreme_times(
    spark, group_rows, waits
):
    rng = random.Random(3)
    passages = [
        (
            rng.choice(["H", "H", "H", "H", "C", None]),
            rng.choice([0, 0, 0, None]),
            rng.choice(["1", "2", "3", None]),
            rng.choice([rng.randrange(-1500, 3000), 60 * rng.randrange(-25, 50)]),
            rng.choice([0, 60, rng.randrange(-300, 900), 86_400, -(2**31)]),
        )
        for _ in range(500)
    ]
    passages += [
        *passages[:50],
        ("H", 0, "1", 2**31 - 301, 2**31 - 1),
        ("H", 0, "2", 2**31 - 1, 0),
    ]
    null_arrival_rows = [("H", 0, "1", None, 0), ("H", 0, "2", None, 0)]
    with settings(spark, {MAX_GROUP_ROWS: group_rows}):
        result_df = missed_connections(
            spark.createDataFrame(passages + null_arrival_rows, PASSAGE_SCHEMA), *waits
        )
        assert_rows_equal(result_df, brute_force_missed_connections(passages, *waits))


def test_duplicate_and_incomplete_observations_add_no_connections(spark, tmp_path):
    poll_fields = {
        "call_timestamp": datetime(2022, 1, 10),
        "cluster_id": "C",
        "realtime": True,
        "service_day": 0,
    }
    base_row = {**poll_fields, "stop_id": "S", "trip_id": "T"}
    inbound = {
        **base_row,
        "pattern_id": "N:1:0",
        "scheduled_arrival": 1400,
        "arrival_delay": 90,
    }
    outbound = {
        **base_row,
        "pattern_id": "N:2:0",
        "scheduled_arrival": 1600,
        "arrival_delay": 0,
    }
    incomplete = [
        {**outbound, "trip_id": "U", column: None} for column in list(outbound)[2:]
    ]
    data_dir = write_tables(
        tmp_path, realtime_log=[inbound, inbound, outbound, outbound, *incomplete]
    )
    result_df = realtime.missed_connections(spark, data_dir)
    assert_rows_equal(result_df, [("C", "N:1", 1, 1, 1, 1, 1.0)])
    assert_matches_sql(result_df, build_statement("missed_connections"), data_dir)
