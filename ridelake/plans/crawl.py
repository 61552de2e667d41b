"""Jobs that crawl the network API and flatten its responses."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from ridelake.analytics import crowding, topology
from ridelake.functions.payloads import HTTP_OK
from ridelake.models import extracts, open_extracts
from ridelake.operators.merge import (
    one_row_per_key,
    union_by_name,
    union_labelled,
    upsert,
)
from ridelake.plans.dataset import Dataset
from ridelake.schemas import RAW_TABLE_SCHEMAS, get_list_payload_schema
from ridelake.sources.api import REQUEST_KEYS, Api, RecordedApi, build_requests
from ridelake.sources.csv_files import load_or_build, write_csv
from ridelake.sources.versioned import VersionedTable
from ridelake.sources.warehouse import Warehouse
from ridelake.workspace import Scratch, run_concurrently

_log = logging.getLogger(__name__)


def ingest_referentials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api: Api | None = None,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Crawl lines, their clusters and stops, cities and occupancy, and write five CSV extracts.

    Without an ``api``, the crawl recorded in ``network_responses`` is replayed. A line list saved
    by an earlier run is reused. The outcome of each request is persisted and returned.

    ``extra_fields`` extends the schema of ``lines``, ``clusters``, ``stops`` or ``cities``, using
    the API's field names: ``{"lines": "operatorName string, night boolean"}``.
    """
    extra_fields = extra_fields or {}
    api = api or RecordedApi(Dataset(spark, data_dir).crawl_responses)
    warehouse = Warehouse(spark, output_dir)
    response_dfs = []

    def crawl(stage: str, requests: DataFrame) -> DataFrame:
        responses = warehouse.replace(f"landing.{stage}", api.fetch(requests))
        response_dfs.append(responses)
        return responses

    def load_or_fetch_lines() -> DataFrame:
        return load_or_build(
            spark,
            warehouse.csv_path("transit_lines"),
            ", ".join(
                filter(
                    None,
                    [RAW_TABLE_SCHEMAS["transit_lines"], extra_fields.get("lines")],
                )
            ),
            lambda: extracts.lines(
                crawl("lines", api.pages("lines")),
                get_list_payload_schema("lines", extra_fields),
            ),
        )

    # Run the stages sequentially to stay within the API's concurrent request limit.
    line_requests = build_requests(load_or_fetch_lines(), "id", "clusters", "stops")
    place_responses = crawl("places", line_requests.union(api.pages("cities")))
    line_stops = extracts.line_stops(
        place_responses, get_list_payload_schema("stops", extra_fields)
    )
    occupancy_responses = crawl(
        "occupancy", build_requests(line_stops, "id", "occupancy")
    )
    tables = {
        "line_clusters": extracts.line_clusters(
            place_responses, get_list_payload_schema("clusters", extra_fields)
        ),
        "line_stops": line_stops,
        "stop_occupancy": extracts.stop_occupancy(occupancy_responses),
        "cities": extracts.cities(
            place_responses, get_list_payload_schema("cities", extra_fields)
        ),
    }
    outcomes, *_ = run_concurrently(
        spark,
        partial(
            warehouse.replace,
            "reports.crawl",
            extracts.get_request_outcomes(union_by_name(response_dfs)),
        ),
        *(
            partial(write_csv, df, warehouse.csv_path(name))
            for name, df in tables.items()
        ),
    )
    if num_failures := outcomes.filter("NOT ok").count():
        _log.warning(
            "%d requests failed; see %s", num_failures, warehouse.path("reports.crawl")
        )
    return outcomes


def ingest_all_api_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the network extracts with all API fields, including unexpected ones, and profile each field.

    Overwrites the existing extracts in the ``all_fields`` layer.
    """
    responses = Dataset(spark, data_dir).crawl_responses
    warehouse = Warehouse(spark, output_dir)

    def ingest(endpoint: str) -> DataFrame:
        table_name, _ = open_extracts.EXTRACTS[endpoint]
        with Scratch(spark) as scratch:
            df = open_extracts.extract_all_fields(responses, endpoint, scratch)
            return open_extracts.profile_fields(
                warehouse.replace(f"all_fields.{table_name}", df), endpoint
            )

    profiles = run_concurrently(
        spark, *(partial(ingest, endpoint) for endpoint in open_extracts.EXTRACTS)
    )
    return union_labelled("endpoint", dict(zip(open_extracts.EXTRACTS, profiles)))


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api: Api | None = None,
) -> DataFrame:
    """Fetch each known line's clusters, stops and schedules and each stop's occupancy, once.

    Responses are written to ``landing.network_responses`` so downstream steps never refetch them.
    Pass a ``LiveApi`` to configure the transport, URL templates, headers and request concurrency;
    without an ``api``, the recorded crawl is replayed.
    """
    data = Dataset(spark, data_dir)
    api = api or RecordedApi(data.crawl_responses)
    requests = build_requests(data.lines, "id", "clusters", "stops", "schedules").union(
        build_requests(data.line_stops, "id", "occupancy")
    )
    responses = Warehouse(spark, output_dir).replace(
        "landing.network_responses", api.fetch(requests)
    )
    is_ok = col("status").eqNullSafe(HTTP_OK)
    error_message = expr(
        "coalesce(nullif(error, ''), 'HTTP status ' || status, 'no answer')"
    )
    return responses.select(
        *REQUEST_KEYS,
        "url_path",
        "status",
        is_ok.alias("ok"),
        when(is_ok, col("body")).alias("body"),
        when(~is_ok, error_message).alias("error"),
    )


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crawled line list into a table."""
    return extracts.lines(Dataset(spark, data_dir).crawl_responses)


def extract_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crawled list of municipalities into a table."""
    return extracts.cities(Dataset(spark, data_dir).crawl_responses)


def extract_line_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each crawled line's clusters in route order."""
    return extracts.line_clusters(Dataset(spark, data_dir).crawl_responses)


def extract_line_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each crawled line's stops in route order."""
    return extracts.line_stops(Dataset(spark, data_dir).crawl_responses)


def extract_line_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the crawled timetable payloads, whose schema is unknown, into their JSON members."""
    return extracts.parse_line_schedules(Dataset(spark, data_dir).crawl_responses)


def extract_stop_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten crawled occupancy into one row per stop, direction and time slot."""
    return extracts.stop_occupancy(Dataset(spark, data_dir).crawl_responses)


def upsert_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the crawled lines into the line table and return each row with its merge outcome.

    The first run initializes the table from ``transit_lines``. The merge is a single atomic commit,
    so readers see either the old version or the new one.
    """
    data = Dataset(spark, data_dir)
    table_path = f"{Warehouse(spark, output_dir).root}/merged_lines"
    table = VersionedTable(
        spark, table_path, f"{RAW_TABLE_SCHEMAS['transit_lines']}, outcome string"
    )
    if table.version < 0:
        table.replace(
            one_row_per_key(data.lines, "id").withColumn("outcome", lit("kept"))
        )
    crawled_lines = one_row_per_key(extracts.lines(data.crawl_responses), "id")
    table.replace(upsert(table.read().drop("outcome"), crawled_lines, "id"))
    return table.read()


def network_stop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each line's stops between the saved extract and the latest crawl."""
    data = Dataset(spark, data_dir)
    return topology.diff_line_stops(
        data.line_stops, extracts.line_stops(data.crawl_responses)
    )


def line_occupancy_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy by line, direction and time slot to locate peak crowding."""
    return crowding.aggregate_by_line_and_slot(extract_stop_occupancy(spark, data_dir))


def occupancy_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stop-direction pairs into four groups by the shape of their daily occupancy profile."""
    return crowding.cluster_crowding_profiles(extract_stop_occupancy(spark, data_dir))
