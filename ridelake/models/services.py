"""The service fact table of trips by service date, and diagnostics for the trips it excludes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ridelake.functions.dates import date_from_epoch, date_key
from ridelake.functions.ids import stop_code, without_network
from ridelake.functions.values import first_match
from ridelake.models.calendar import is_in_calendar
from ridelake.operators.skew import prepare_for_skew_join

_ORIGIN_SEQUENCE = 1


def trip_summary(timings: DataFrame) -> DataFrame:
    """Return one row per trip, with its first and last stop and its earliest and latest valid time."""

    def sortable_time(name: str) -> Column:
        return when(isnotnull(f"{name}_number"), struct(f"{name}_number", name))

    return timings.groupBy("trip_id").agg(
        stop_code(min_by("stop_id", "stop_sequence")).alias("origin_code"),
        stop_code(max_by("stop_id", "stop_sequence")).alias("end_code"),
        F.min(sortable_time("departure_time"))["departure_time"].alias(
            "departure_time"
        ),
        F.max(sortable_time("arrival_time"))["arrival_time"].alias("arrival_time"),
        *_trip_aggregates(),
    )


def fact_trips(timings: DataFrame) -> DataFrame:
    """Aggregate timings to one row per trip, using the rules of the service fact table.

    The origin is the stop with sequence 1, so it is null for a trip without one. Start and end times
    are compared as strings, so hours must be zero-padded to sort chronologically.
    """
    return timings.groupBy("trip_id").agg(
        *_terminal_code_aggregates(),
        F.min("departure_time").alias("departure_time"),
        F.max("arrival_time").alias("arrival_time"),
        *_trip_aggregates(),
    )


@dataclass(frozen=True)
class ServiceSources:
    """Inputs to the service fact table: the timetable, code lookup extracts and dimensions to match."""

    stop_times: DataFrame
    trips: DataFrame
    service_dates: DataFrame
    lines: DataFrame
    line_stops: DataFrame
    dim_line: DataFrame
    dim_stop: DataFrame


def fact_services(timings: DataFrame, sources: ServiceSources) -> DataFrame:
    """Build the service fact table, with one row per trip, service date, terminal stop pair and line.

    Stop codes and line names have no network prefix, so a trip fans out to every stop or line that
    shares them. Lookups are deduplicated before joining, and dates are joined last, so the full
    fact table is produced once and never shuffled.
    """
    return (
        _join_network_ids(fact_trips(timings), sources)
        .join(_get_dates_by_service(sources), "service_id")
        .select(
            "service_date_id",
            "departure_stop_id",
            "arrival_stop_id",
            "line_id",
            "trip_id",
            "service_id",
            "departure_time",
            "arrival_time",
            "nb_stops",
            "cum_break_duration",
            "trip_duration",
            "avg_duration_between_two_stops",
            col("bikes_allowed").alias("top_bikes_allowed"),
        )
    )


def compute_service_performance(
    sources: ServiceSources, arrival_log: DataFrame, passages: DataFrame
) -> DataFrame:
    """Compute status and delays per service fact trip, date and line, including runs absent from the feed.

    A run is ``cancelled`` if its latest poll reported a cancellation. The history is pre-aggregated to
    one row per run before the timetable join, so busy clusters and heavily polled trips cause no skew.
    """
    service_date = date_from_epoch(col("service_day"))
    run_keys = {
        "service_date_id": when(is_in_calendar(service_date), date_key(service_date)),
        "trip_id": without_network(col("trip_id")),
    }
    cancelled_at = when(col("realtime_state") == "CANCELED", col("call_timestamp"))
    observed_runs = (
        arrival_log.withColumns(run_keys)
        .groupBy(*run_keys)
        .agg(F.max(cancelled_at).eqNullSafe(F.max("call_timestamp")).alias("cancelled"))
    )
    delay_aggregates = {
        "first_delay": max_by(
            "delay", struct(-col("scheduled_arrival").cast("long"), "delay")
        ),
        "last_delay": max_by("delay", struct("scheduled_arrival", "delay")),
        "max_delay": F.max("delay"),
    }
    tracked_runs = (
        passages.withColumns(run_keys)
        .groupBy(*run_keys)
        .agg(
            count("*").alias("passages"),
            *(delay.alias(name) for name, delay in delay_aggregates.items()),
        )
    )
    status_conditions = {
        "unseen": isnull("cancelled"),
        "cancelled": col("cancelled"),
        "tracked": isnotnull("passages"),
    }
    return (
        _join_network_ids(_get_trip_terminals(sources), sources)
        .select("line_id", "trip_id", "service_id")
        .distinct()
        .join(_get_dates_by_service(sources), "service_id")
        .join(observed_runs, list(run_keys), "left")
        .join(tracked_runs, list(run_keys), "left")
        .withColumn("status", first_match(status_conditions, otherwise="untracked"))
        .fillna(0, "passages")
        .select(
            "service_date_id",
            "line_id",
            "trip_id",
            "status",
            "passages",
            *delay_aggregates,
        )
    )


def count_trips_by_line_and_day(sources: ServiceSources) -> DataFrame:
    """Count the distinct service fact trips per line and date, and those that allow bikes.

    Trips are counted per service before the dates are joined, so the fact table is never materialised.
    """
    return (
        _join_network_ids(_get_trip_terminals(sources), sources)
        .groupBy("line_id", "service_id", "bikes_allowed")
        .agg(count_distinct("trip_id").alias("trips"))
        .join(_get_dates_by_service(sources), "service_id")
        .groupBy("line_id", "service_date_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            expr("sum(if(bikes_allowed = 1, trips, 0)) AS bike_trips"),
        )
    )


def find_dropped_trips(sources: ServiceSources) -> DataFrame:
    """Return the trips excluded from the fact table, each with the first matching ``reason``."""
    stop_codes = sources.line_stops.select("code", lit(False).alias("listed"))
    stop_codes = stop_codes.union(_get_stops_by_code(sources).select("code", lit(True)))
    stop_codes = prepare_for_skew_join(stop_codes.groupBy("code").agg(F.max("listed")))
    line_counts = (
        _get_lines_by_route(sources).groupBy("route_id").agg(count("*").alias("lines"))
    )
    date_counts = (
        _get_dates_by_service(sources)
        .groupBy("service_id")
        .agg(count("*").alias("dates"))
    )
    drop_reasons = {
        "no_trip": "route_id IS NULL",
        "no_calls": "end_code IS NULL",
        "no_first_call": "origin_code IS NULL",
        "unknown_stop": "origin_listed IS NULL OR end_listed IS NULL",
        "stop_not_in_dimension": "NOT (origin_listed AND end_listed)",
        "unknown_line": "lines IS NULL",
        "no_date": "dates IS NULL",
    }
    reason = first_match(
        {name: expr(condition) for name, condition in drop_reasons.items()}
    )
    return (
        _get_trip_terminals(sources)
        .join(sources.trips, "trip_id", "full")
        .join(stop_codes.toDF("origin_code", "origin_listed"), "origin_code", "left")
        .join(stop_codes.toDF("end_code", "end_listed"), "end_code", "left")
        .join(prepare_for_skew_join(line_counts), "route_id", "left")
        .join(prepare_for_skew_join(date_counts), "service_id", "left")
        .select("trip_id", "route_id", reason.alias("reason"))
        .dropna(subset="reason")
    )


def _trip_aggregates() -> list[Column]:
    return [
        count_distinct("stop_sequence").alias("nb_stops"),
        F.sum("stop_duration").alias("cum_break_duration"),
        F.max("total_trip_duration").alias("trip_duration"),
        avg("from_prev_stop_duration").alias("avg_duration_between_two_stops"),
    ]


def _terminal_code_aggregates() -> list[Column]:
    origin_stop_id = F.max(
        when(col("stop_sequence") == _ORIGIN_SEQUENCE, col("stop_id"))
    )
    end_stop_id = max_by("stop_id", "stop_sequence")
    return [
        stop_code(origin_stop_id).alias("origin_code"),
        stop_code(end_stop_id).alias("end_code"),
    ]


def _get_trip_terminals(sources: ServiceSources) -> DataFrame:
    return sources.stop_times.groupBy("trip_id").agg(*_terminal_code_aggregates())


def _join_network_ids(trip_terminals: DataFrame, sources: ServiceSources) -> DataFrame:
    stops = _get_stops_by_code(sources)
    return (
        trip_terminals.join(sources.trips, "trip_id")
        .join(stops.toDF("origin_code", "departure_stop_id"), "origin_code")
        .join(stops.toDF("end_code", "arrival_stop_id"), "end_code")
        .join(_get_lines_by_route(sources), "route_id")
    )


def _get_stops_by_code(sources: ServiceSources) -> DataFrame:
    matched_stops = sources.line_stops.join(
        sources.dim_stop.selectExpr("stop_id AS id"), "id", "semi"
    )
    return matched_stops.select("code", "id").distinct()


def _get_lines_by_route(sources: ServiceSources) -> DataFrame:
    route_lines = sources.lines.selectExpr("shortname AS route_id", "id AS line_id")
    return route_lines.join(
        sources.dim_line.select("line_id"), "line_id", "semi"
    ).distinct()


def _get_dates_by_service(sources: ServiceSources) -> DataFrame:
    service_date = col("service_date")
    valid_dates = sources.service_dates.filter(is_in_calendar(service_date))
    return valid_dates.select(
        "service_id", date_key(service_date).alias("service_date_id")
    )
