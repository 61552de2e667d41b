"""Compare every job expressible in SQL with its reference query on dirty, edge-case and empty tables."""

import json
from functools import partial
from importlib.resources import files

import pytest

from ridelake.cli import discover_jobs
from ridelake.plans import crawl, sql
from ridelake.plans import files as file_jobs
from ridelake.plans.sql import build_statement
from ridelake.workspace import run_concurrently, pin
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    collect_rows,
    run_sql,
    get_sample_dir,
)

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ != file_jobs.__name__
}
JOB_MODULES = sorted({job.__module__ for job in JOBS.values()})
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if files(sql).joinpath(f"{name}.sql").is_file() and name != "extract_line_schedules"
]
JOBS_WITH_ORDERED_GROUPS = [
    "stg_trip_indic",
    "fact_services",
    "timetable_violations",
    "route_stop_patterns",
    "line_leg_distances",
    "segment_delay_gain",
    "survey_sheet_catalog",
    "survey_load_profile",
    "survey_by_line",
    "fill_untimed_calls",
]
EXPENSIVE_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir).drop("integration_date")
    assert_matches_sql(result_df, build_statement(name), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_and_avoids_expensive_operators(spark, rough_dir, name):
    with executed_plans(spark) as plans:
        check(spark, name, rough_dir)
    assert any("Scan parquet" in plan for plan in plans)
    assert not [
        operator
        for operator in EXPENSIVE_PLAN_OPERATORS
        for plan in plans
        if operator in plan
    ]


def test_executed_plans_include_materialised_intermediates(spark):
    with executed_plans(spark) as plans:
        pin(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert [
        operator
        for operator in EXPENSIVE_PLAN_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize("name", JOBS_WITH_ORDERED_GROUPS)
def test_splitting_hot_groups_preserves_results(spark, rough_dir, tight_limits, name):
    check(spark, name, rough_dir)


@pytest.mark.parametrize("module", JOB_MODULES)
def test_jobs_match_sql_on_ties_and_boundary_values(spark, edge_dir, module):
    job_names = [name for name in JOBS_WITH_SQL if JOBS[name].__module__ == module]
    run_concurrently(
        spark, *(partial(check, spark, name, edge_dir) for name in job_names)
    )


@pytest.mark.parametrize("module", JOB_MODULES)
def test_jobs_handle_empty_tables_in_shared_session(spark, empty_dir, module):
    def check_on_empty_input(name):
        if name in JOBS_WITH_SQL:
            check(spark, name, empty_dir)
        else:
            assert JOBS[name](spark, empty_dir).isEmpty(), name

    run_concurrently(
        spark,
        *(
            partial(check_on_empty_input, name)
            for name, job in JOBS.items()
            if job.__module__ == module
        ),
    )


def test_line_schedules_match_sql_after_json_normalisation(spark):
    def normalise_json(rows):
        return [
            (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
        ]

    data_dir = get_sample_dir("sf0.01")
    _, expected = run_sql(build_statement("extract_line_schedules"), data_dir)
    assert_rows_equal(
        normalise_json(collect_rows(crawl.extract_line_schedules(spark, data_dir))),
        normalise_json(expected),
    )
