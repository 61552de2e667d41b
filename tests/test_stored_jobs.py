"""Tests for persisted job outputs and rerun behaviour."""

import json
import logging
import re
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelake import cli
from ridelake.plans import crawl, files, realtime, ridership, warehouse
from ridelake.plans.sql import build_statement
from ridelake.schemas import CSV_TABLES
from ridelake.sources.api import LiveApi
from ridelake.sources.csv_files import read_csv, write_csv
from ridelake.sources.tables import read_table
from ridelake.sources.warehouse import Warehouse
from ridelake.sources.workbooks import decode_json_lines
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


def read_output(output, table_name):
    return output.spark.read.parquet(output.path(table_name))


def test_warehouse_rebuild_overwrites_partial_output(spark, rough_dir, output, caplog):
    partial_dir = Path(output.path("core.fact_services"))
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-00000.parquet").write_text(
        "a half-written file, made up for the test"
    )
    with caplog.at_level(logging.INFO, "ridelake"):
        counts_df = warehouse.build_warehouse(
            spark, rough_dir, output.root, catalog_prefix="rebuilt"
        )

    for model, layer, _ in collect_rows(
        counts_df.filter("model_name != 'dim_calendar'")
    ):
        sql = build_statement("dim_stop" if model == "stg_stop_hierarchy" else model)
        assert_matches_sql(
            spark.table(f"rebuilt_{layer}.{model}").drop("integration_date"),
            sql,
            rough_dir,
        )
    assert read_output(output, "reports.key_tests").count() == 4
    assert "FAIL dim_line unique" in caplog.text
    assert spark.catalog.functionExists("calculate_distance")


def test_valid_keys_pass_all_key_checks(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "data", transit_lines=[("N:1", "N:1"), ("N:2", "N:2")]
    )
    assert warehouse.warehouse_key_checks(spark, data_dir, output.root).isEmpty()
    assert_rows_equal(
        read_output(output, "reports.key_tests").select("failures", "passed"),
        [(0, True)] * 4,
    )


def test_crawl_rerun_reuses_lines_and_produces_same_extracts(spark, rough_dir, output):
    def read_extracts():
        names = (
            "transit_lines",
            "cities",
            "line_clusters",
            "line_stops",
            "stop_occupancy",
        )
        return [
            (name, *row)
            for name in names
            for row in collect_rows(read_csv(spark, output.csv_path(name)))
        ]

    first_run_rows = collect_rows(
        crawl.ingest_referentials(spark, rough_dir, output.root)
    )
    saved_rows = read_extracts()
    assert len(saved_rows) == sum(row[-1] for row in first_run_rows) > 0
    second_run_df = crawl.ingest_referentials(spark, rough_dir, output.root)
    assert_rows_equal(
        second_run_df, [row for row in first_run_rows if row[0] != "lines"]
    )
    assert_rows_equal(read_extracts(), saved_rows)


def test_upsert_lines_is_idempotent(spark, rough_dir, output):
    first_run_rows = collect_rows(
        crawl.upsert_lines(spark, rough_dir, output.root).drop("outcome")
    )
    second_run_df = crawl.upsert_lines(spark, rough_dir, output.root)
    assert_rows_equal(second_run_df.drop("outcome"), first_run_rows)
    assert second_run_df.filter("outcome IN ('inserted', 'updated')").isEmpty()


def make_observation(day, trip_id):
    timestamp = datetime(2022, 1, day, tzinfo=timezone.utc)
    return {
        "call_timestamp": timestamp,
        "cluster_id": "A",
        "service_day": 0,
        "trip_id": trip_id,
    }


def test_observation_counts_stay_exact_after_late_duplicate_and_extended_batches(
    spark, tmp_path, output
):
    def ingest_and_get_totals(dir_name, rows, batch_name=None):
        data_dir = write_tables(tmp_path / dir_name, realtime_log=rows)
        runs_df = realtime.approx_vehicle_runs(spark, data_dir, output.root, batch_name)
        return tuple(
            runs_df.filter("period = 'ALL'").select("sightings", "approx_runs").first()
        )

    history_rows = [
        make_observation(1, "a"),
        make_observation(1, "b"),
        make_observation(2, "a"),
    ]
    late_rows = [make_observation(1, "a"), make_observation(1, "c")]
    assert ingest_and_get_totals("history", history_rows) == (3, 2)
    assert (
        ingest_and_get_totals("late", late_rows)
        == ingest_and_get_totals("late", late_rows)
        == ingest_and_get_totals("copy of late", late_rows)
        == (5, 3)
    )
    assert ingest_and_get_totals(
        "history", [*history_rows, make_observation(2, "d")]
    ) == (6, 4)
    assert ingest_and_get_totals(
        "history", [make_observation(1, "e")], batch_name="next delivery"
    ) == (7, 5)


def test_survey_ingestion_scans_cells_once(spark, rough_dir, output):
    for job in (ridership.ingest_surveys, ridership.survey_replace_line):
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": 2000}
        ), executed_plans(spark) as plans:
            job(spark, rough_dir, output.root)
        scans = [
            node
            for plan in plans
            for node in plan.split("\n\n")
            if "survey_sheet_rows" in node
        ]
        assert len([scan for scan in scans if "cells" in scan]) == 1


def test_crawl_saves_requested_extra_fields(spark, tmp_path, output):
    response = (
        1,
        "lines",
        "1",
        datetime(2022, 1, 1),
        200,
        '[{"id":"N:1","runBy":"Town","night":true,"x":1}]',
    )
    data_dir = write_tables(tmp_path / "data", network_responses=[response])
    crawl.ingest_referentials(
        spark,
        data_dir,
        output.root,
        extra_fields={"lines": "runBy string, night boolean"},
    )
    saved_df = read_csv(spark, output.csv_path("transit_lines"))
    assert_rows_equal(
        saved_df.select("id", *saved_df.columns[8:]), [("N:1", "Town", "true")]
    )


def test_unknown_api_fields_are_saved_as_separate_columns(spark, tmp_path, output):
    records = [
        {"id": "a", "ID": 1, "line_id": "", "x.y": [1]},
        {"id": None, "ID": 2.5, "x.y": "7", "gone": None},
    ]
    response = (1, "stops", "L", datetime(2022, 1, 1), 200, json.dumps(records))
    data_dir = write_tables(tmp_path / "data", network_responses=[response])
    assert_rows_equal(
        crawl.ingest_all_api_fields(spark, data_dir, output.root).drop("endpoint"),
        [
            ("id", True, 2, 1, 1, None, None),
            ("ID", False, 2, 2, 0, 1.0, 2.5),
            ("line_id", False, 2, 1, 1, None, None),
            ("x.y", False, 2, 2, 1, None, None),
        ],
    )
    saved_df = read_output(output, "all_fields.line_stops").selectExpr(
        "line_id", "line_id_", "id_", "to_json(x_y)", "gone"
    )
    assert_rows_equal(
        saved_df, [("L", "", 1.0, "[1]", None), ("L", None, 2.5, '"7"', None)]
    )


def test_staging_view_reflects_raw_tables_unless_materialized(spark, rough_dir, output):
    model = "staging.stg_stop_hierarchy"
    changes_df = warehouse.publish_staging_view(
        spark, rough_dir, output.root, "published"
    )
    assert_matches_sql(changes_df, build_statement("publish_staging_view"), rough_dir)
    assert spark.catalog.getTable(f"published_{model}").tableType == "VIEW"
    assert not Path(output.path(model)).exists()
    materialized_df = warehouse.publish_staging_view(
        spark, rough_dir, output.root, "published", {model: "table"}
    )
    assert (
        materialized_df.count() > 0
        and materialized_df.filter("table_rows != view_rows").isEmpty()
    )


def test_model_can_be_configured_as_view(spark, edge_dir, output):
    counts_df = warehouse.build_warehouse(
        spark, edge_dir, output.root, model_kinds={"staging.stg_trip_indic": "view"}
    )
    assert_matches_sql(counts_df, build_statement("build_warehouse"), edge_dir)
    assert spark.catalog.tableExists("staging_stg_trip_indic")
    assert not Path(output.path("staging.stg_trip_indic")).exists()


def test_source_files_are_loaded_into_raw_tables(spark, rough_dir, tmp_path, output):
    for name in CSV_TABLES:
        suffix = "txt" if name == "trips" else "csv"
        write_csv(
            read_table(spark, rough_dir, name), f"{tmp_path}/delivery/{name}.{suffix}"
        )
    (tmp_path / "books").mkdir()
    columns, rows = run_sql("FROM survey_sheet_rows", rough_dir)
    json_lines = (json.dumps(dict(zip(columns, row))) for row in rows)
    (tmp_path / "books" / "all.json").write_text("\n".join(json_lines))

    profile_df = files.load_csv_tables(spark, f"{tmp_path}/delivery", output.root)
    counts_df = files.load_workbooks(
        spark, f"{tmp_path}/books", output.root, decode_json_lines
    )

    for name in ("transit_lines", "line_stops", "trips", "survey_sheet_rows"):
        assert_matches_sql(
            read_table(spark, f"{output.root}/raw", name), f"FROM {name}", rough_dir
        )
    totals_df = ridership.ingest_surveys(
        spark, f"{tmp_path}/books", output.root, decoder=decode_json_lines
    )
    assert_matches_sql(totals_df, build_statement("ingest_surveys"), rough_dir)
    summary_df = files.ingest_workbooks(
        spark, f"{tmp_path}/books", output.root, decode_json_lines
    )
    flows_df = read_output(output, "ridership.updown_per_cluster_inout")
    assert (
        sum(workbook.od_rows for workbook in summary_df.collect()) == flows_df.count()
    )
    assert sum(row.row_count for row in counts_df.collect()) == len(rows)
    _, expected = run_sql(
        """SELECT 'cities', 'epci', count(*), count(*) - count(epci), count(DISTINCT epci),
            sum(length(epci)) FROM cities""",
        rough_dir,
    )
    assert_rows_equal(profile_df.filter("column_name = 'epci'"), expected)


def test_all_jobs_are_documented():
    documented = re.findall(
        r"^- `(\w+)`",
        (Path(__file__).parent.parent / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented) == sorted(cli.discover_jobs())


def test_cli_runs_job_by_name(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text("id,name\n1,first\n")
    (tmp_path / "b.csv").write_text("name,id\nsecond,2\n")
    options = ["--output-dir", output.root, "--schema", "id int, name string"]
    cli.main(
        [
            "merge_csv_files",
            f"{tmp_path}/*.csv",
            *options,
            "--save-result",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), [(1, "first"), (2, "second")]
    )
    assert_rows_equal(
        read_csv(spark, output.csv_path("merged")), [("1", "first"), ("2", "second")]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["build_warehouse", "data"],
        ["survey_od", "data", "--interval"],
    ],
)
def test_cli_rejects_unknown_jobs_and_invalid_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
