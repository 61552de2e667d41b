"""Jobs that build the star schema, in full or one table at a time."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from ridelake.analytics import geography
from ridelake.functions.geo import register_sql_functions
from ridelake.models import calendar, extracts, network, ridership, services, timetable
from ridelake.operators.checks import summarise_key_tests, key_violations
from ridelake.operators.merge import union_labelled
from ridelake.plans.dataset import Dataset
from ridelake.schemas import RAW_TABLE_SCHEMAS
from ridelake.sources.warehouse import Warehouse
from ridelake.workspace import run_concurrently

_log = logging.getLogger(__name__)

# Primary key of each dimension, which must be unique and non-null.
_DIMENSION_KEYS = {"dim_line": "line_id", "dim_stop": "stop_id"}
# Partition column of the service fact tables, so that date filters can prune partitions.
_FACT_DATE_COLUMN = "service_date_id"


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
    clock_unit: str = "hhmmss",
    model_kinds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild all staging, dimension and fact tables, run key checks, and return row counts.

    Every run overwrites every table, so an interrupted run can be retried without clean-up. Failed
    key checks are reported but do not stop the build. ``clock_unit="seconds"`` gives durations in
    elapsed seconds. A ``layer.table`` set to ``view`` in ``model_kinds`` is registered as a
    temporary view instead of being materialised.
    """
    register_sql_functions(spark)
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    now = datetime.now(timezone.utc)
    models: dict[str, DataFrame] = {}

    def save_model(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        if (model_kinds or {}).get(name) == "view":
            models[name] = warehouse.view(name, df)
        else:
            models[name] = warehouse.replace(name, df, *partition_by)
        return models[name]

    def build_stops() -> DataFrame:
        hierarchy = network.build_stop_hierarchy(
            dataset.line_stops,
            dataset.stops,
            dataset.line_clusters,
            dataset.cities,
            now,
        )
        staged_df = save_model("staging.stg_stop_hierarchy", hierarchy)
        save_model("core.dim_cluster", network.dim_cluster(staged_df, now))
        return save_model("core.dim_stop", staged_df)

    def build_network_and_services() -> None:
        lines, stops, timings = run_concurrently(
            spark,
            lambda: save_model("core.dim_line", network.dim_line(dataset.lines, now)),
            build_stops,
            lambda: save_model(
                "staging.stg_trip_indic",
                timetable.compute_call_timings(dataset.stop_times, clock_unit),
            ),
        )
        sources = replace(dataset.service_sources, dim_line=lines, dim_stop=stops)
        bridge = network.build_stop_line_bridge(dataset.line_stops, lines, stops)
        run_concurrently(
            spark,
            lambda: save_model(
                "core.fact_services",
                services.fact_services(timings, sources),
                _FACT_DATE_COLUMN,
            ),
            lambda: save_model("core.fact_relation_stop_line", bridge),
            lambda: _check_keys(warehouse, dim_line=lines, dim_stop=stops),
        )

    run_concurrently(
        spark,
        build_network_and_services,
        lambda: save_model("core.dim_calendar", calendar.dim_calendar(spark)),
        lambda: save_model(
            "core.dim_time",
            ridership.dim_time(
                ridership.filter_rows_with_mode_counts(dataset.workbooks)
            ),
        ),
        lambda: save_model(
            "core.fact_stop_flow", ridership.fact_stop_flow(dataset.flows)
        ),
    )
    row_counts = {
        name: models[name].agg(count("*").alias("row_count")) for name in sorted(models)
    }
    return union_labelled("name", row_counts).selectExpr(
        "substring_index(name, '.', -1) AS model_name",
        "substring_index(name, '.', 1) AS layer",
        "row_count",
    )


def refresh_network_from_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the network dimensions and bridge table from the latest crawl and return line coverage."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    responses = dataset.crawl_responses
    line_stops = extracts.line_stops(responses)
    hierarchy = network.build_stop_hierarchy(
        line_stops,
        dataset.stops,
        extracts.line_clusters(responses),
        extracts.cities(responses),
    )
    lines, stops = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "core.dim_line", network.dim_line(extracts.lines(responses))
        ),
        lambda: warehouse.replace("core.dim_stop", hierarchy),
    )
    stop_line_pairs = network.build_stop_line_bridge(line_stops, lines, stops)
    bridge, *_ = run_concurrently(
        spark,
        lambda: warehouse.replace("core.fact_relation_stop_line", stop_line_pairs),
        lambda: warehouse.replace("core.dim_cluster", network.dim_cluster(stops)),
        lambda: _check_keys(warehouse, dim_line=lines, dim_stop=stops),
    )
    return geography.compute_line_coverage(stops, bridge)


def warehouse_key_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List duplicate and null keys in the line and stop dimensions. Duplicates cause join fan-out."""
    dataset = Dataset(spark, data_dir)
    return _check_keys(
        Warehouse(spark, output_dir),
        dim_line=dataset.dim_line,
        dim_stop=dataset.dim_stop,
    )


def dropped_stops_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why stops are missing from the stop dimension and suggest a likely city match."""
    dataset = Dataset(spark, data_dir)
    return network.find_dropped_stops(dataset.line_stops, dataset.cities)


def stg_stop_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each stop with its cluster and city, for inspection before the dimensions are overwritten."""
    hierarchy = Dataset(spark, data_dir).dim_stop
    return Warehouse(spark, output_dir).replace("staging.stg_stop_hierarchy", hierarchy)


def publish_staging_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
    model_kinds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the stop staging model as a view and count the changes a rebuild from the crawl would make.

    The saved extracts are loaded into raw tables, and the stop dimension is populated from the view.
    Crawl data then overwrites the raw tables; the view reflects this but the dimension does not.
    ``model_kinds`` may set ``layer.table`` to ``view`` or ``table``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    staging_name = "staging.stg_stop_hierarchy"
    dimension_name = "core.dim_stop"

    def load_raw_tables(tables: Mapping[str, DataFrame]) -> None:
        typed_tables = {
            f"raw.{name}": df.to(StructType.fromDDL(RAW_TABLE_SCHEMAS[name]))
            for name, df in tables.items()
        }
        run_concurrently(
            spark,
            *(partial(warehouse.publish, *table) for table in typed_tables.items()),
        )

    load_raw_tables(
        {name: getattr(dataset, name) for name in network.HIERARCHY_SOURCES}
    )
    sources = {
        name: warehouse.sql_name(f"raw.{name}") for name in network.HIERARCHY_SOURCES
    }
    model_queries = {
        staging_name: network.build_stop_hierarchy_query(sources),
        dimension_name: f"TABLE {warehouse.sql_name(staging_name)}",
    }
    for name, query in model_queries.items():
        warehouse.save_model(name, query, (model_kinds or {}).get(name))
    extractors = {
        "line_stops": extracts.line_stops,
        "line_clusters": extracts.line_clusters,
        "cities": extracts.cities,
    }
    load_raw_tables(
        {name: extract(dataset.crawl_responses) for name, extract in extractors.items()}
    )
    return geography.count_pending_changes(
        *(
            spark.table(warehouse.sql_name(name))
            for name in (dimension_name, staging_name)
        )
    )


def dim_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stop dimension: each stop with its accessibility, cluster and city."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.replace(
        "core.dim_stop", stg_stop_hierarchy(spark, data_dir, warehouse.root)
    )


def dim_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cluster dimension: each group of stops that share a name, with their cities."""
    clusters = network.dim_cluster(Dataset(spark, data_dir).known_stops)
    return Warehouse(spark, output_dir).replace("core.dim_cluster", clusters)


def dim_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the line dimension, with vehicle capacity and network name."""
    return Warehouse(spark, output_dir).replace(
        "core.dim_line", Dataset(spark, data_dir).dim_line
    )


def dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the time-band dimension: each surveyed band with its bounds and period of the day."""
    time_bands = ridership.dim_time(
        ridership.filter_rows_with_mode_counts(Dataset(spark, data_dir).workbooks)
    )
    return Warehouse(spark, output_dir).replace("core.dim_time", time_bands)


def stg_trip_indic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dwell, leg, cumulative and total durations per stop call, computed from HHMMSS integers."""
    timings = timetable.compute_call_timings(Dataset(spark, data_dir).stop_times)
    return Warehouse(spark, output_dir).replace("staging.stg_trip_indic", timings)


def fact_services(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock_unit: str = "hhmmss",
) -> DataFrame:
    """Write the main fact table: trips by service date, with line, terminal stops and timings."""
    dataset = Dataset(spark, data_dir)
    timings = timetable.compute_call_timings(dataset.stop_times, clock_unit)
    fact_df = services.fact_services(timings, dataset.service_sources)
    return Warehouse(spark, output_dir).replace(
        "core.fact_services", fact_df, _FACT_DATE_COLUMN
    )


def fact_service_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table of actual performance per scheduled trip and service date."""
    dataset = Dataset(spark, data_dir)
    fact_df = services.compute_service_performance(
        dataset.service_sources, dataset.log, dataset.passages
    )
    return Warehouse(spark, output_dir).replace(
        "core.fact_service_performance", fact_df, _FACT_DATE_COLUMN
    )


def fact_relation_stop_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bridge table between lines and the stops they serve."""
    dataset = Dataset(spark, data_dir)
    bridge = network.build_stop_line_bridge(
        dataset.line_stops, dataset.dim_line, dataset.dim_stop
    )
    return Warehouse(spark, output_dir).replace("core.fact_relation_stop_line", bridge)


def fact_stop_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table of passenger flows between clusters by trip purpose."""
    fact_df = ridership.fact_stop_flow(Dataset(spark, data_dir).flows)
    return Warehouse(spark, output_dir).replace("core.fact_stop_flow", fact_df)


def _check_keys(warehouse: Warehouse, **dimensions: DataFrame) -> DataFrame:
    """Write the key violations and test results, log each result, and return the violations."""
    violations_by_model = {
        name: key_violations(df, _DIMENSION_KEYS[name])
        for name, df in dimensions.items()
    }
    violations = warehouse.replace(
        "reports.key_violations", union_labelled("model_name", violations_by_model)
    )
    test_results = {
        name: summarise_key_tests(violations.filter(col("model_name") == name))
        for name in dimensions
    }
    for result in warehouse.replace(
        "reports.key_tests", union_labelled("model_name", test_results)
    ).collect():
        level, status = (
            (logging.INFO, "PASS") if result.passed else (logging.WARNING, "FAIL")
        )
        _log.log(
            level,
            "%s %s %s (%d keys)",
            status,
            result.model_name,
            result.test_name,
            result.failures,
        )
    return violations
