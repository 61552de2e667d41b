"""Tests for reader and writer round trips, failures and limits. No test opens a network connection."""

import io
import json
import time
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id

from ridelake import workspace
from ridelake.sources import api, workbooks
from ridelake.sources.csv_files import infer_types, load_or_build, read_csv, write_csv
from ridelake.sources.versioned import VersionedTable
from ridelake.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows, settings

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    "007",
    " é ",
    "a,b",
    '"',
    '""',
    'x\\"y',
    "\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "NULL",
    "\\N",
    "🚌",
]


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    schema = "TEXT string, NUMBER double, AGAIN string"
    rows = [
        (text, 0.1 + i * 1e21, text) for i, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None, None, None)] * 2
    write_csv(
        spark.createDataFrame([*rows, ("", 1.0, "")], schema), str(tmp_path / "out")
    )
    loaded_df = read_csv(spark, str(tmp_path / "out"), schema.lower())
    assert loaded_df.columns == ["text", "number", "again"]
    assert_rows_equal(loaded_df, [*rows, (None, 1.0, None)])


def test_large_csv_files_are_split_unless_they_have_quoted_line_breaks(spark, tmp_path):
    single_line_rows = [
        (i, text)
        for i, text in enumerate(EDGE_CASE_STRINGS * 2000)
        if not set(text) & set("\r\n")
    ]
    multiline_rows = [*single_line_rows[:9000], (-1, "late\nbreak"), (-2, "\r")]
    for name, rows in {"plain": single_line_rows, "broken": multiline_rows}.items():
        write_csv(
            spark.createDataFrame(rows, "id int, text string").coalesce(1),
            f"{tmp_path}/{name}",
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 16_000}):
        loaded_df = read_csv(spark, f"{tmp_path}/plain", "id int, text string")
        assert loaded_df.select(spark_partition_id()).distinct().count() > 8
        assert_rows_equal(
            read_csv(spark, f"{tmp_path}/*", "id int, text string"),
            single_line_rows + multiline_rows,
        )


def test_csv_files_are_aligned_by_header(spark, tmp_path):
    contents = {
        "plain.csv": "id,name\n01,first\nid,name again\n",
        "windows [1] 50%+{é}.csv": '\N{BYTE ORDER MARK}"NAME",Id\r\nsecond,02\r\n',
        "two lines.csv": '\N{BYTE ORDER MARK}"NAME",Id\r\n"two\r\nlines",04\r\n',
        "extra.csv": "size.m,id\n3,03",
        "header only.csv": "id,unused\n",
        "nothing.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    merged_df = read_csv(spark, f"{tmp_path}/*.csv")
    assert sorted(merged_df.columns) == ["id", "name", "size.m", "unused"]
    assert_rows_equal(
        merged_df.select("id", "name", "`size.m`"),
        [
            ("01", "first", None),
            ("id", "name again", None),
            ("02", "second", None),
            ("03", None, "3"),
            ("04", "two\nlines", None),
        ],
    )
    typed_df = read_csv(spark, f"{tmp_path}/extra.csv", "absent double, id int")
    assert_rows_equal(typed_df, [(None, 3)])


def test_type_inference_keeps_codes_as_strings(spark):
    columns = {
        "bigint": ["-3", None, "10"],
        "double": ["1", "2.5", "1.0E-7"],
        "boolean": ["True", "false", None],
        "date": ["2022-01-10", None, None],
        "timestamp": ["2022-01-10T08:00:00Z", None, None],
        "string.code": ["12", "007", "3"],
        "string.day": ["2022-02-30", None, None],
        "string.none": [None, None, None],
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    typed_df = infer_types(spark.createDataFrame(list(zip(*columns.values())), schema))
    assert typed_df.dtypes == [(name, name.split(".")[0]) for name in columns]


def test_csv_preserves_microsecond_precision(spark, tmp_path):
    timestamps_df = spark.sql("SELECT timestamp_micros(1641776523456789) AS moment")
    write_csv(timestamps_df, str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), "moment timestamp"),
        collect_rows(timestamps_df),
    )


def test_saved_extract_is_reused_unless_empty(spark, tmp_path):
    def load_and_count(num_rows):
        return load_or_build(
            spark, str(tmp_path / "ids"), "id bigint", lambda: spark.range(num_rows)
        ).count()

    assert [load_and_count(0), load_and_count(3), load_and_count(5)] == [0, 3, 3]


def test_live_api_limits_concurrency_and_returns_failures_as_rows(spark):
    def fake_transport(url, headers):
        start_time = time.time()
        time.sleep(0.03)
        if url.endswith("/3"):
            raise TimeoutError("too slow")
        return (404 if url.endswith("/4") else 200), json.dumps(
            [url, headers, start_time, time.time()]
        )

    client = api.LiveApi(
        spark, "base", fake_transport, {"origin": "test"}, {"stops": "/s/{key}"}, 2
    )
    keys_df = spark.range(48).selectExpr("string(nullif(id % 24, 0)) AS key")
    rows = client.fetch(api.build_requests(keys_df, "key", "stops")).collect()

    outcomes = {row.request_key: (row.status, row.error) for row in rows}
    expected = {str(key): (200, None) for key in range(1, 24)}
    assert len(rows) == 23
    assert outcomes == {
        **expected,
        "3": (None, "TimeoutError: too slow"),
        "4": (404, None),
    }
    calls = [json.loads(row.body) for row in rows if row.body]
    assert ["base/s/7", {"origin": "test"}] in [call[:2] for call in calls]
    assert (
        max(sum(other[2] <= call[2] < other[3] for other in calls) for call in calls)
        <= 2
    )


def test_default_transport_returns_http_error_status(monkeypatch):
    def raise_http_error(request, timeout):
        body = io.BytesIO(f"{request.full_url} {request.get_header('Origin')}".encode())
        raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, body)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    response = api.http_get("https://example.invalid/a?route=N:é 1", {"origin": "test"})
    assert response == (429, "https://example.invalid/a?route=N:%C3%A9%201 test")


def test_read_workbooks_uses_custom_decoder(spark, tmp_path):
    def decode_lines(path, content):
        for row_index, line in enumerate(content.decode().splitlines()):
            yield path[-5:], "only", row_index, [
                cell or None for cell in line.split(";")
            ]

    (tmp_path / "nested").mkdir()
    (tmp_path / "a.txt").write_text("é;;1\nx", encoding="utf-8")
    (tmp_path / "nested" / "b.txt").write_text("y")
    assert_rows_equal(
        workbooks.read_workbooks(spark, str(tmp_path), decode_lines),
        [
            ("a.txt", "only", 0, ["é", None, "1"]),
            ("a.txt", "only", 1, ["x"]),
            ("b.txt", "only", 0, ["y"]),
        ],
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        workbooks.read_workbooks(spark, str(tmp_path / "missing"), decode_lines)


def test_excel_cells_are_decoded_as_strings(monkeypatch):
    sheet_pdf = pd.DataFrame([["NA", "", 3.0], [float("nan"), 1e-5, 12]], dtype=object)
    monkeypatch.setattr(pd, "read_excel", lambda *_, **__: {"MD": sheet_pdf})
    assert list(workbooks.decode_excel("C1.xls", b"")) == [
        ("C1.xls", "MD", 0, ["NA", None, "3"]),
        ("C1.xls", "MD", 1, [None, "0.00001", "12"]),
    ]


def test_versioned_table_commits_are_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "id bigint")

    partition_expr = col("id") % 2
    open_table().commit(spark.range(4), partition_expr)
    with pytest.raises(Exception, match="interrupted"):
        open_table().replace(
            spark.range(9).where("id < 8 OR raise_error('interrupted')")
        )
    assert_rows_equal(open_table().read(), [(0,), (1,), (2,), (3,)])

    table, stale_table = open_table(), open_table()
    table.commit(spark.range(10, 12), partition_expr, replacing=[0], version=1)
    for writer in (table, stale_table):
        writer.commit(spark.range(20, 22), partition_expr, version=1)
        assert_rows_equal(writer.read(), [(1,), (3,), (10,), (11,)])
    assert_rows_equal(table.read([0, 7]), [(10,)])
    assert_rows_equal(
        spark.read.parquet(*table.superseded_folders()), [(0,), (2,), (20,), (21,)]
    )


def test_versioned_table_instance_expires_only_its_own_commits(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint", grace_commits=1)
    for value in range(1, 5):
        table.replace(spark.range(value, value + 1))
    assert_rows_equal(table.read(), [(4,)])
    assert_rows_equal(spark.read.parquet(*table.superseded_folders()), [(0,), (3,)])


def test_partition_overwrite_preserves_other_partitions_and_string_keys(
    spark, tmp_path
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "line string, edition int")

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_partitions(
        "a.flows", make_df(("03", 1), ("3", 1), ("x/y: 5%", 1), ("", 1)), "line"
    )
    partitions_df = make_df(("3", 2), ("x/y: 5%", 2), ("new", 2)).select("line")
    stored_df = warehouse.reload_partitions("a.flows", make_df(("3", 2)), partitions_df)
    assert_rows_equal(stored_df, [("03", 1), ("3", 2), (None, 1)])
    assert spark.read.parquet(warehouse.path("a.flows")).count() == 3


def test_scratch_files_are_deleted_on_exit(spark):
    with workspace.Scratch(spark) as scratch:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in scratch.pin(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_tables_and_views_can_be_queried_by_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="named")
    for num_rows in (5, 2):
        warehouse.replace("core.plain", spark.range(num_rows))
        warehouse.append(
            "core.parted",
            spark.range(num_rows).selectExpr("'0' || id AS part", "id"),
            "part",
        )
    warehouse.view("staging.lazy", spark.range(4))
    assert spark.table("named_core.plain").count() == 2
    assert spark.table("named_core.parted").where("part = '01'").count() == 2
    assert spark.table("staging_lazy").count() == 4


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    state = workspace.LoopState(spark.range(3))
    state.advance(state.rows.selectExpr("id + 1 AS id"))
    files = [*state.rows.inputFiles(), *workspace.pin(state.rows).inputFiles()]
    assert files and all(
        spark.conf.get(workspace.CHECKPOINT_DIR) in path for path in files
    )
    assert_rows_equal(state.rows, [(1,), (2,), (3,)])


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_root(cluster_session)
