"""Scheduled service supply metrics: trips, passenger capacity, distance and vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping,
    lit,
    unix_date,
)

from ridelake.functions.dates import HOUR_SECONDS, iso_week
from ridelake.functions.geo import haversine_km
from ridelake.lookups import ALL
from ridelake.models import network, timetable
from ridelake.operators.sequences import LagFold
from ridelake.operators.skew import prepare_for_skew_join


def aggregate_daily_by_line(
    line_days: DataFrame, dim_line: DataFrame, dim_calendar: DataFrame
) -> DataFrame:
    """Return trips, capacity, bike-friendly trips and the week-over-week trip change per line and day."""
    prev_week_window = (
        Window.partitionBy("line_id")
        .orderBy(unix_date("date_actual"))
        .rangeBetween(-7, -7)
    )
    return _join_dimensions(line_days, dim_line, dim_calendar).select(
        "line_id",
        "service_date_id",
        col("weekend_indr").alias("weekend"),
        "trip_count",
        "bike_trips",
        "places",
        (col("trip_count") - F.max("trip_count").over(prev_week_window)).alias(
            "change_from_last_week"
        ),
    )


def build_weekly_rollup(
    line_days: DataFrame, dim_line: DataFrame, dim_calendar: DataFrame
) -> DataFrame:
    """Roll up runs, lines and capacity by ISO week, network and mode, with subtotals at each ``depth``."""
    levels = ["iso_week", "reseau_name", "transport_mode"]
    return (
        _join_dimensions(line_days, dim_line, dim_calendar)
        .withColumn("iso_week", iso_week(col("date_actual")))
        .rollup(*levels)
        .agg(
            sum(1 - grouping(level) for level in levels).alias("depth"),
            F.sum("trip_count").alias("runs"),
            count_distinct("line_id").alias("line_count"),
            F.sum("places").alias("places"),
        )
        .fillna(ALL, levels)
        .select("depth", *levels, "runs", "line_count", "places")
    )


def build_service_calendar(
    trips: DataFrame, service_dates: DataFrame, dim_calendar: DataFrame
) -> DataFrame:
    """Return the date dimension rows that have service, with service, route and trip counts."""
    daily_counts = (
        trips.groupBy("route_id", "service_id")
        .count()
        .join(service_dates, "service_id")
        .groupBy("service_date")
        .agg(
            count_distinct("service_id").alias("service_count"),
            count_distinct("route_id").alias("route_count"),
            F.sum("count").alias("trip_count"),
        )
    )
    return dim_calendar.join(daily_counts, expr("date_actual = service_date")).drop(
        "service_date"
    )


def compute_commercial_speed(
    stop_times: DataFrame,
    trips: DataFrame,
    service_dates: DataFrame,
    line_stops: DataFrame,
) -> DataFrame:
    """Compute vehicle-kilometres, vehicle-hours and speed per route, timing legs arrival to arrival."""
    legs = timetable.scan_trips(
        timetable.parse_stop_times(stop_times).select(
            "trip_id", "stop_sequence", "stop_code", "arrival"
        ),
        from_code=LagFold("stop_code"),
        from_arrival=LagFold("arrival"),
    ).filter("arrival > from_arrival")
    stop_positions = network.get_positions_by_key(line_stops, "code")
    day_counts = prepare_for_skew_join(
        service_dates.groupBy("service_id").agg(count("*").alias("days"))
    )
    total_legs = col("legs") * col("days")
    return (
        legs.join(trips, "trip_id")
        .groupBy("route_id", "service_id", "from_code", "stop_code")
        .agg(count("*").alias("legs"), expr("sum(arrival - from_arrival) AS seconds"))
        .join(day_counts, "service_id")
        .join(stop_positions.toDF("from_code", "start"), "from_code")
        .join(stop_positions.toDF("stop_code", "end"), "stop_code")
        .groupBy("route_id")
        .agg(
            F.sum(total_legs).alias("legs"),
            F.sum(total_legs * haversine_km(col("start"), col("end"))).alias(
                "vehicle_km"
            ),
            (expr("sum(seconds * days)") / HOUR_SECONDS).alias("vehicle_hours"),
        )
        .withColumn("speed_kmh", col("vehicle_km") / col("vehicle_hours"))
    )


def peak_vehicles(
    stop_times: DataFrame, trips: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Return the peak number of concurrent trips per route and day, and when it first occurs.

    Starts and ends are netted per second, so a trip that ends as another starts does not overlap it.
    """
    active_services, date_mapping = timetable.group_dates_by_service_pattern(
        trips, service_dates, ["route_id"]
    )
    group_keys = ["route_id", "typical_date"]
    events_sql = "stack(2, start, 1, 1, end, -1, 0) AS (second, change, starts)"
    aggregations = F.sum("change").alias("change"), F.sum("starts").alias("starts")
    net_changes = (
        timetable.compute_trip_spans(stop_times, trips)
        .filter("end > start")
        .selectExpr("route_id", "service_id", events_sql)
        .join(active_services, ["route_id", "service_id"])
        .groupBy(*group_keys, "second")
        .agg(*aggregations)
    )
    return (
        net_changes.withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(*group_keys).orderBy("second")),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("starts").alias("trip_count"),
            expr("-sum(change * second) AS service_seconds"),
            F.max("under_way").alias("peak_trips"),
            expr("max_by(second, struct(under_way, -second)) AS peak_at"),
        )
        .join(date_mapping, group_keys)
        .select(
            "route_id",
            "service_date",
            "trip_count",
            "service_seconds",
            "peak_trips",
            "peak_at",
        )
    )


def _join_dimensions(
    line_days: DataFrame, dim_line: DataFrame, dim_calendar: DataFrame
) -> DataFrame:
    line_attributes = dim_line.groupBy("line_id").agg(
        F.max("reseau_name").alias("reseau_name"),
        coalesce(F.max("transport_mode"), lit("UNKNOWN")).alias("transport_mode"),
        F.max("transport_capacity").alias("capacity"),
    )
    return (
        line_days.join(line_attributes, "line_id")
        .join(
            dim_calendar.withColumnRenamed("id", "service_date_id"), "service_date_id"
        )
        .withColumn("places", col("trip_count") * col("capacity"))
    )
