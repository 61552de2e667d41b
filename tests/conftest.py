"""Shared fixtures: the Spark session and directories of dirty, edge-case and empty test data."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from ridelake.operators.skew import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from ridelake.schemas import RAW_TABLE_SCHEMAS
from ridelake.session import build_session
from tests.edge_tables import EdgeCaseTableGenerator
from tests.support import get_sample_dir, settings, write_tables

# Columns that are never null in the feeds, and tables that never contain duplicate rows.
NON_NULL_COLUMNS = {
    "line_stops": {"line_id", "way_order"},
    "line_clusters": {"line_id", "way_order"},
    "trips": {"trip_id", "route_id", "service_id"},
    "calendar_dates": {"service_id", "date"},
    "stop_times": {"trip_id", "stop_id", "stop_sequence"},
    "realtime_log": {"call_timestamp", "cluster_id"},
    "realtime_responses": {"response_id", "call_timestamp"},
    "network_responses": {"response_id", "endpoint", "request_key", "call_timestamp"},
    "survey_sheet_rows": {"path", "sheet", "row_idx", "cells"},
}
TABLES_WITHOUT_DUPLICATES = {"trips", "network_responses", "survey_sheet_rows"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ridelake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so that small tables exercise skew handling and non-broadcast joins."""
    limits = {
        MAX_GROUP_ROWS: 6,
        MAX_BROADCAST_ROWS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Write a copy of the smallest sample dataset with injected nulls and duplicate rows."""
    rng = random.Random(7)
    tables = {}
    for name in RAW_TABLE_SCHEMAS:
        rows = pq.read_table(f"{get_sample_dir()}/{name}.parquet").to_pylist()
        for row in rows:
            for column in sorted(row.keys() - NON_NULL_COLUMNS.get(name, set())):
                if rng.random() < 0.015:
                    row[column] = None
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 15 + 1)
        rng.shuffle(rows)
        tables[name] = rows
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("edge"), **EdgeCaseTableGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
