"""Jobs that ingest and analyze the ridership survey workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ridelake.analytics import assignment, demand, journeys, matrices
from ridelake.analytics import ridership as reports
from ridelake.models import ridership
from ridelake.models.sheets import Workbooks
from ridelake.operators.merge import union_by_name, union_labelled
from ridelake.plans.dataset import Dataset
from ridelake.plans.survey_tables import store_per_line, store_tables
from ridelake.sources.database import Database
from ridelake.sources.warehouse import Warehouse
from ridelake.sources.workbooks import Decoder, read_workbooks
from ridelake.workspace import Scratch, run_concurrently

_log = logging.getLogger(__name__)


def ingest_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Load all workbooks into the three ridership tables and return stored totals per table and line.

    With a ``decoder``, ``data_dir`` is a directory of workbook files. Each table is partitioned by line,
    so a rerun overwrites only the lines it reads, and is then exported as one merged CSV. Invalid sheets
    go to ``rejects.sheets``, also by line. If ``database`` is given, this run's rows are written to it too.
    """
    with Scratch(spark) as scratch:
        if decoder:
            workbooks = Workbooks(scratch.pin(read_workbooks(spark, data_dir, decoder)))
        else:
            workbooks = Dataset(spark, data_dir).workbooks
        tables = store_tables(
            workbooks.inspected_once(scratch), Warehouse(spark, output_dir), database
        )
    return (
        union_labelled("table_name", tables)
        .groupBy("table_name", "line")
        .agg(count("*").alias("row_count"), reports.passengers().alias("passengers"))
    )


def survey_replace_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each line's first workbook, then overwrite only that line's flows from its latest workbook.

    Workbooks are ordered by path, and those with no flows are ignored.
    """
    warehouse = Warehouse(spark, output_dir)
    with Scratch(spark) as scratch:
        workbooks = Dataset(spark, data_dir).workbooks.inspected_once(scratch, "MD")
        by_line = ridership.filter_rows_with_flows(workbooks).groupBy("line")
        versions = scratch.pin(
            by_line.agg(F.min("path").alias("first"), F.max("path").alias("last"))
        )
        flows = ridership.origin_destination(workbooks, with_path=True)
        for batch in (
            versions.select("line", "first"),
            versions.filter("last != first").select("line", "last"),
        ):
            batch_flows = flows.join(
                batch.drop("line").toDF("path"), "path", "semi"
            ).drop("path")
            latest_flows = store_per_line(
                warehouse, "ridership.latest_flows", batch_flows, batch.select("line")
            )
    return latest_flows


def survey_sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every sheet listed in a workbook, with a failure reason for unreadable sheets."""
    return Dataset(spark, data_dir).workbooks.catalog()


def survey_od(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the origin-destination matrices of all workbooks into one long table."""
    return Dataset(spark, data_dir).flows


def survey_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the transfer counts to and from connecting lines."""
    return ridership.by_connecting_line(Dataset(spark, data_dir).workbooks)


def survey_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the transfer counts to and from other travel modes."""
    return ridership.by_connecting_mode(Dataset(spark, data_dir).workbooks)


def survey_boardings_alightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum boardings and alightings by line, cluster, direction and time band."""
    return reports.boardings_and_alightings(Dataset(spark, data_dir).flows)


def survey_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers on board after each stop, to find a line's peak load segment."""
    return matrices.compute_load_profile(Dataset(spark, data_dir).workbooks)


def survey_top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest origin-destination pairs per line and trip purpose."""
    return reports.top_flows(ridership.fact_stop_flow(Dataset(spark, data_dir).flows))


def survey_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each line's totals by direction, time band and purpose against its overall sheet."""
    return reports.level_reconciliation(Dataset(spark, data_dir).flows)


def survey_margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet rows whose reported total does not match the sum of their cells."""
    return matrices.find_margin_mismatches(Dataset(spark, data_dir).workbooks)


def survey_access_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's access and egress mode shares, separating boardings from alightings."""
    workbooks = Dataset(spark, data_dir).workbooks
    return reports.access_mode_share(
        ridership.by_connecting_mode(workbooks, boardings_are_up=True)
    )


def survey_line_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-to-line transfer matrix from the survey counts of both lines."""
    return reports.line_transfers(survey_by_line(spark, data_dir))


def survey_cluster_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the workbooks' manually entered cluster names to the network's cluster codes."""
    data = Dataset(spark, data_dir)
    return demand.match_clusters(
        ridership.get_cluster_names(data.workbooks), data.lines, data.line_clusters
    )


def survey_passenger_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger-kilometres from surveyed daily flows between clusters with known coordinates."""
    data = Dataset(spark, data_dir)
    return demand.passenger_km(data.flows, data.lines, data.line_clusters)


def survey_gravity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a gravity model to identify cluster pairs with higher or lower ridership than expected.

    The coefficients are logged and written to ``reports.gravity_coefficients``.
    """
    predictions, model = demand.gravity_model(survey_passenger_km(spark, data_dir))
    coefficients = {"intercept": model.intercept, **model.coefficients}
    _log.info("Gravity model coefficients: %s", coefficients)
    report = spark.range(1).select(
        *(lit(value).alias(term) for term, value in coefficients.items())
    )
    Warehouse(spark, output_dir).replace("reports.gravity_coefficients", report)
    return predictions


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each origin-destination matrix to match the on-board boarding and alighting counts."""
    return matrices.balance_flows(Dataset(spark, data_dir).workbooks)


def demand_versus_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare surveyed weekday demand with scheduled capacity, by line and time band."""
    data = Dataset(spark, data_dir)
    return demand.demand_versus_capacity(
        data.flows, data.stop_times, data.trips, data.service_dates, data.dim_line
    )


def passenger_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each line's delay by surveyed ridership to show where passengers lose the most time."""
    data = Dataset(spark, data_dir)
    return demand.passenger_delay(data.flows, data.passages, data.lines)


def passenger_journey_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Chain surveyed rides into journeys and assign them to each weekday's trips until loads converge.

    Returns the vehicle load after each stop call on the surveyed lines for every weekday. Journeys are
    written to ``assignment.journeys``. On each day, every surveyed ride is either assigned to a vehicle
    or recorded in ``assignment.unserved`` with a ``reason``.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    trips = data.trips.join(data.workbooks.lines().toDF("route_id"), "route_id", "semi")
    with Scratch(spark) as scratch:
        rides, transfers, timetable = run_concurrently(
            spark,
            lambda: scratch.pin(
                journeys.counted_rides(data.flows, data.lines, data.line_clusters)
            ),
            lambda: journeys.reported_changes(
                survey_by_line(spark, data_dir), data.lines, data.line_clusters
            ),
            lambda: assignment.weekday_timetable(
                data.stop_times,
                trips,
                data.service_dates,
                data.line_stops,
                data.dim_line,
                scratch,
            ),
        )
        chained_journeys = journeys.chain(
            rides.filter("reason IS NULL"), transfers, scratch
        )
        journey_demand = warehouse.replace("assignment.journeys", chained_journeys)
        itineraries = assignment.itineraries(journey_demand, timetable, scratch)
        all_demand = union_by_name([journey_demand, journeys.unlocated(rides)])
        warehouse.replace(
            "assignment.unserved",
            assignment.unserved(all_demand, itineraries, timetable),
        )
        vehicle_loads = assignment.settle(itineraries, timetable.daily_calls(), scratch)
        return warehouse.replace(
            "assignment.vehicle_loads", timetable.on_each_date(vehicle_loads)
        )
