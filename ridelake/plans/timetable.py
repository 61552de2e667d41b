"""Jobs for timetable data quality and scheduled service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.analytics import frequency, supply, timetable_audit
from ridelake.models import interpolation, services, timetable
from ridelake.models.calendar import dim_calendar
from ridelake.plans.dataset import Dataset
from ridelake.sources.warehouse import Warehouse


def stop_call_timings_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell, leg, cumulative and total durations in seconds for each distinct stop call."""
    stop_times = Dataset(spark, data_dir).stop_times
    return timetable.compute_call_timings(
        stop_times, "seconds", distinct=True
    ).selectExpr(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time_number AS arrival_seconds",
        "departure_time_number AS departure_seconds",
        "stop_duration",
        "from_prev_stop_duration",
        "cum_trip_duration",
        "total_trip_duration",
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's terminal stops, call count, and dwell, total and mean leg time in seconds."""
    stop_times = Dataset(spark, data_dir).stop_times
    return services.trip_summary(
        timetable.compute_call_timings(stop_times, "seconds", distinct=True)
    )


def fill_untimed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate stop times that are missing or invalid in the feed."""
    dataset = Dataset(spark, data_dir)
    return interpolation.interpolate_stop_times(dataset.stop_times, dataset.line_stops)


def timetable_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a timetable feed before loading and write the stop calls that violate a rule."""
    dataset = Dataset(spark, data_dir)
    violations = timetable_audit.find_violations(
        dataset.stop_times, dataset.trips, dataset.line_stops
    )
    return Warehouse(spark, output_dir).replace(
        "reports.timetable_violations", violations
    )


def dropped_trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why scheduled trips are missing from the service fact table."""
    return services.find_dropped_trips(Dataset(spark, data_dir).service_sources)


def route_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's distinct stop patterns, main pattern and duplicate trips."""
    dataset = Dataset(spark, data_dir)
    return timetable_audit.extract_stop_patterns(dataset.stop_times, dataset.trips)


def service_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List service dates with their calendar attributes and service volume."""
    dataset = Dataset(spark, data_dir)
    return supply.build_service_calendar(
        dataset.trips, dataset.service_dates, dim_calendar(spark)
    )


def line_daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passenger capacity and bike-friendly trips per line and day."""
    dataset = Dataset(spark, data_dir)
    daily_trip_counts = services.count_trips_by_line_and_day(dataset.service_sources)
    return supply.aggregate_daily_by_line(
        daily_trip_counts, dataset.dim_line, dim_calendar(spark)
    )


def network_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly supply by network and transport mode, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    daily_trip_counts = services.count_trips_by_line_and_day(dataset.service_sources)
    return supply.build_weekly_rollup(
        daily_trip_counts, dataset.dim_line, dim_calendar(spark)
    )


def route_commercial_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's vehicle-kilometres, vehicle-hours and speed over the full timetable."""
    dataset = Dataset(spark, data_dir)
    return supply.compute_commercial_speed(
        dataset.stop_times, dataset.trips, dataset.service_dates, dataset.line_stops
    )


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count peak concurrent trips per route and day, for fleet sizing."""
    dataset = Dataset(spark, data_dir)
    return supply.peak_vehicles(
        dataset.stop_times, dataset.trips, dataset.service_dates
    )


def stop_departures_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per stop and time band, for weekdays and weekends."""
    dataset = Dataset(spark, data_dir)
    return frequency.count_departures_by_band(
        dataset.stop_times, dataset.trips, dataset.service_dates
    )


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service span, headways and expected wait time per route, stop and day."""
    dataset = Dataset(spark, data_dir)
    return frequency.compute_headways(
        dataset.stop_times, dataset.trips, dataset.service_dates
    )


def timed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between routes with a wait of two to ten minutes, per cluster and day."""
    dataset = Dataset(spark, data_dir)
    return frequency.timed_connections(
        dataset.stop_times, dataset.trips, dataset.service_dates, dataset.line_stops
    )
