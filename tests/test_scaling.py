"""Tests for shuffle volume and rows per task as input tables grow."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from ridelake.cli import discover_jobs
from ridelake.operators.skew import MAX_GROUP_ROWS, MAX_TASK_ROWS
from ridelake.plans.sql import build_statement
from ridelake.sources.warehouse import Warehouse
from ridelake.workspace import Scratch
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_stages,
    settings,
    write_tables,
)

DAYS = [date(2022, 1, 3) + timedelta(days) for days in range(70)]
NUM_TRIPS = 200


@pytest.fixture(scope="module")
def daily_dir(tmp_path_factory):
    """Write a timetable where line R runs A-B-C daily and a per-date line X service makes each day unique."""
    date_keys = [int(f"{day:%Y%m%d}") for day in DAYS]
    trips = [f"T{trip}" for trip in range(NUM_TRIPS)]
    return write_tables(
        tmp_path_factory.mktemp("daily"),
        line_stops=[
            {"code": f"000{i}", "cluster": name, "line_id": "R"}
            for i, name in enumerate("ABC")
        ],
        trips=[(trip, "R", "all") for trip in trips]
        + [(f"X{key}", "X", f"S{key}") for key in date_keys],
        calendar_dates=[
            (service, key) for key in date_keys for service in ("all", f"S{key}")
        ],
        stop_times=[
            *(
                (trip, str(seq), *[f"8:{seq}0:00"] * 2, seq)
                for trip, seq in product(trips, range(3))
            ),
            *((f"X{key}", "1", None, "8:15:00", 0) for key in date_keys),
        ],
    )


def max_shuffle_write_records(stages):
    return max(stage.shuffleWriteRecords() for stage in stages)


def test_earliest_arrivals_do_not_shuffle_each_trip_for_each_day(spark, daily_dir):
    expected_arrivals = {"A": 25200, "B": 29400, "C": 30000}
    with executed_stages(spark) as stages:
        result_df = discover_jobs()["earliest_arrival_from_hub"](spark, daily_dir)
        assert_rows_equal(
            result_df,
            [
                (day, *arrival)
                for day, arrival in product(DAYS, expected_arrivals.items())
            ],
        )
    assert max_shuffle_write_records(stages) < 5 * NUM_TRIPS


def test_connections_do_not_shuffle_each_stop_time_for_each_day(spark, tmp_path):
    days = range(20220101, 20220131)
    services = [*["all"] * NUM_TRIPS, *map(str, days)]
    times = [f"{6 + trip // 60}:{trip % 60:02}:00" for trip in range(len(services))]
    data_dir = write_tables(
        tmp_path,
        line_stops=[{"code": "0001", "cluster": "A"}],
        trips=[
            (f"T{trip}", f"R{trip % 3}", service)
            for trip, service in enumerate(services)
        ],
        calendar_dates=[
            (service, day) for day in days for service in ("all", str(day))
        ],
        stop_times=[
            (f"T{trip}", "1", stop_time, stop_time, 1)
            for trip, stop_time in enumerate(times)
        ],
    )
    with executed_stages(spark) as stages:
        result_df = discover_jobs()["timed_connections"](spark, data_dir)
        assert_matches_sql(result_df, build_statement("timed_connections"), data_dir)
    assert max_shuffle_write_records(stages) <= len(services)


def max_rows_per_task(spark, job_name, data_dir, row_limit):
    with settings(spark, {MAX_TASK_ROWS: row_limit}), executed_stages(spark) as stages:
        assert_matches_sql(
            discover_jobs()[job_name](spark, data_dir),
            build_statement(job_name),
            data_dir,
        )
    return max(
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in stages
        if not stage.outputRecords()
    )


@pytest.fixture(scope="module")
def polled_dir(tmp_path_factory):
    passage = {
        "cluster_id": "C",
        "pattern_id": "N:1:0",
        "stop_id": "S",
        "realtime": True,
    }
    schedule = {"service_day": 1641772800, "scheduled_arrival": 3600}
    polls = [
        {"call_timestamp": datetime(2022, 1, 10, 0, i), "arrival_delay": i}
        for i in (1, 1, 2, 3)
    ]
    log_rows = [
        {**passage, **schedule, **poll, "trip_id": f"N:{trip}"}
        for trip in range(NUM_TRIPS)
        for poll in polls
    ]
    return write_tables(tmp_path_factory.mktemp("polled"), realtime_log=log_rows)


def test_betweenness_task_count_scales_with_pair_count(spark, tmp_path):
    leaves = [f"C{leaf}" for leaf in range(39)]
    star_graph = [
        {"line_id": leaf, "way_order": i, "code": code}
        for leaf in leaves
        for i, code in enumerate(["H", leaf])
    ]
    with settings(spark, {MAX_TASK_ROWS: 40}), executed_stages(spark) as stages:
        result_df = discover_jobs()["approx_cluster_betweenness"](
            spark, write_tables(tmp_path, line_clusters=star_graph)
        )
        assert_rows_equal(
            result_df, [("H", 39, 38 / 40), *((leaf, 1, 0.0) for leaf in leaves)]
        )
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        < 40 * 40 / 4
    )


def test_partition_discovery_does_not_use_one_task_per_directory(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    num_lines = 2 * spark.sparkContext.defaultParallelism + 40
    written_df = warehouse.replace(
        "a.flows", spark.range(num_lines).selectExpr("id", "string(id) AS line"), "line"
    )
    with executed_stages(spark) as stages:
        stored_df = warehouse.read("a.flows", written_df.schema)
    assert sum(stage.numTasks() for stage in stages) <= num_lines - 40
    assert_rows_equal(stored_df, [(line, str(line)) for line in range(num_lines)])
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_fill_untimed_calls_limits_rows_per_task(spark, daily_dir):
    with settings(spark, {MAX_GROUP_ROWS: 20}):
        assert max_rows_per_task(spark, "fill_untimed_calls", daily_dir, 300) <= 300


def test_forecast_error_limits_rows_per_task(spark, polled_dir):
    with settings(spark, {MAX_GROUP_ROWS: 20}):
        assert (
            max_rows_per_task(spark, "forecast_error_by_horizon", polled_dir, 300)
            <= 300
        )


def test_forecast_error_splits_skewed_passage_across_tasks(spark, tmp_path):
    passage = {
        "cluster_id": "C",
        "pattern_id": "N:1:0",
        "stop_id": "S",
        "trip_id": "N:1",
        "realtime": True,
    }
    schedule = {"service_day": 1641772800, "scheduled_arrival": 3600}
    polls = [
        {
            "call_timestamp": datetime(2022, 1, 10) + timedelta(seconds=i // 2),
            "arrival_delay": i % 170,
        }
        for i in [*range(4000), *[7] * 500]
    ]
    data_dir = write_tables(
        tmp_path, realtime_log=[{**passage, **schedule, **poll} for poll in polls]
    )
    with settings(spark, {MAX_GROUP_ROWS: 20}):
        assert (
            max_rows_per_task(spark, "forecast_error_by_horizon", data_dir, 400) <= 400
        )


def test_timetable_validation_shuffles_once_regardless_of_stop_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        line_stops=[
            {"code": f"{stop:04}", "name": str(7**stop)} for stop in range(1, 1000)
        ],
        trips=[(f"T{trip}", "R", "S") for trip in range(30)],
        stop_times=[
            (f"T{trip}", str(seq), *["8:00:00"] * 2, seq)
            for trip in range(30)
            for seq in range(100)
        ],
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), executed_stages(spark) as stages:
        result_df = discover_jobs()["timetable_violations"](spark, data_dir)
        assert_rows_equal(
            result_df, [(f"T{trip}", 0, "unknown_stop", "0") for trip in range(30)]
        )
    assert sum(stage.shuffleWriteRecords() >= 3000 for stage in stages) == 1


def test_partition_reload_does_not_scan_other_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        "a.flows", spark.range(1000).selectExpr("id", "string(id % 2) AS line"), "line"
    )
    updates_df = spark.range(1).selectExpr("id", "'1' AS line")
    with executed_stages(spark) as stages:
        stored_df = warehouse.reload_partitions(
            "a.flows", updates_df, updates_df.select("line")
        )
    assert sum(stage.inputBytes() for stage in stages) == 0
    assert_rows_equal(stored_df.groupBy("line").count(), [("0", 500), ("1", 1)])
