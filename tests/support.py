"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.sql import build_statement
from ridelake.schemas import RAW_TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Each row is a dict or a tuple of the leading columns."""
    fields = (
        declaration.split() for declaration in RAW_TABLE_SCHEMAS[table_name].split(",")
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all raw tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.pop(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def table(spark: SparkSession, table_name: str, *rows: dict | tuple) -> DataFrame:
    """Create a DataFrame from the given rows using a raw table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), RAW_TABLE_SCHEMAS[table_name]
    )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Override Spark session configs and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of every query in the block, including writes."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    plans = []
    previous_execution_id = get_last_execution_id()
    yield plans
    executions = map(
        store.execution, range(previous_execution_id + 1, get_last_execution_id() + 1)
    )
    plans += filter(
        None,
        (
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ),
    )


@contextmanager
def executed_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list populated on exit with the metrics of every stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds}
    stage_infos = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    stages += [
        store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return its column names and rows."""
    connection = duckdb.connect()
    for table_name in RAW_TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        source = path / "**/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{source}', hive_partitioning = false)"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def run_named_query(query_name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows as dicts."""
    columns, rows = run_sql(build_statement(query_name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, with timestamps converted to naive UTC."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets, with a tolerance for rounding in floating-point sums."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match those of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows_equal(df, rows)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-8, abs_tol=1e-9)
    return type(got) is type(want) and got == want
