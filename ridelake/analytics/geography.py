"""Geospatial analysis of stops: distances, walkable neighbours and municipal coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    struct,
    when,
)

from ridelake.functions.geo import haversine_km, make_position, register_sql_functions
from ridelake.lookups import ACCESSIBLE
from ridelake.models import network
from ridelake.operators import proximity
from ridelake.operators.sequences import LagFold, scan
from ridelake.operators.skew import prepare_for_skew_join
from ridelake.workspace import pin

MAX_WALKING_METRES = 300


def compute_leg_distances(line_clusters: DataFrame) -> DataFrame:
    """Compute distances between a line's consecutive clusters with both ``calculate_distance`` and haversine."""
    register_sql_functions(line_clusters.sparkSession)
    waypoints = line_clusters.groupBy("line_id", "way_order").agg(
        F.min(struct("code", "lat", "lon")).alias("here")
    )
    descending_order = [desc("way_order")]
    legs = scan(
        waypoints,
        ["line_id"],
        descending_order,
        {"next": LagFold("here")},
        sized_by=line_clusters,
    )
    return legs.filter("next IS NOT NULL").select(
        "line_id",
        "way_order",
        col("here.code").alias("from_code"),
        col("next.code").alias("to_code"),
        *(
            expr(
                f"calculate_distance(here.lat, here.lon, next.lat, next.lon, '{unit}') AS {name}"
            )
            for name, unit in {"miles": "M", "km": "K", "nautical_miles": "N"}.items()
        ),
        haversine_km(col("here"), col("next")).alias("true_km"),
    )


def find_nearby_stops(
    line_stops: DataFrame, max_metres: float = MAX_WALKING_METRES
) -> DataFrame:
    """Find pairs of stops within walking distance and count the lines that serve both."""
    stops = network.get_positions_by_key(line_stops, "id")
    stop_lines = line_stops.selectExpr("id", "line_id", "true AS served").distinct()
    return (
        proximity.join_within_distance(
            stops.toDF("stop_id", "position"),
            stops.toDF("other_stop_id", "other_position"),
            max_metres,
        )
        .filter("stop_id < other_stop_id")
        .join(stop_lines.selectExpr("id AS stop_id", "line_id"), "stop_id")
        .join(
            stop_lines.withColumnRenamed("id", "other_stop_id"),
            ["other_stop_id", "line_id"],
            "left",
        )
        .groupBy("stop_id", "other_stop_id", "metres")
        .agg(count("served").alias("shared_lines"))
    )


def group_walkable_stops(
    line_stops: DataFrame, max_metres: float = MAX_WALKING_METRES
) -> DataFrame:
    """Assign each stop to an interchange area: a connected component of stops within walking distance."""
    members = pin(
        proximity.group_by_proximity(
            network.get_positions_by_key(line_stops, "id"), max_metres
        )
    )
    group_sizes = (
        members.join(line_stops, "id")
        .groupBy("group_id")
        .agg(
            count_distinct("id").alias("group_stops"),
            count_distinct("line_id").alias("group_lines"),
        )
    )
    return members.join(prepare_for_skew_join(group_sizes), "group_id").selectExpr(
        "id AS stop_id", "group_id", "group_stops", "group_lines"
    )


def find_nearest_accessible_stops(
    dim_stop: DataFrame, max_metres: float = 1000
) -> DataFrame:
    """For each stop not marked wheelchair-accessible, count nearby accessible stops and find the nearest."""
    stops = pin(
        dim_stop.groupBy(col("stop_id").alias("id"))
        .agg(
            F.min(make_position("latitude", "longitude")).alias("position"),
            _any_accessible(),
        )
        .dropna()
    )
    nearest = proximity.find_nearest_within(
        stops.filter("NOT accessible"), stops.filter("accessible"), max_metres
    )
    return nearest.selectExpr(
        "id AS stop_id",
        "in_reach AS alternatives",
        "nearest_id AS nearest_stop_id",
        "metres",
    )


def compute_city_coverage(
    cities: DataFrame, dim_stop: DataFrame, line_stops: DataFrame, dim_line: DataFrame
) -> DataFrame:
    """Compute stop and line counts, accessibility and stop density per municipality, including unserved ones."""
    count_cols = ["stop_count", "accessible_stops", "line_count"]
    line_stop_pairs = line_stops.selectExpr("line_id", "id AS stop_id").distinct()
    city_counts = (
        _get_stop_cities(dim_stop)
        .join(line_stop_pairs.join(dim_line, "line_id", "semi"), "stop_id", "left")
        .groupBy("city_code")
        .agg(*_build_stop_count_aggs(), count_distinct("line_id").alias("line_count"))
    )
    return (
        cities.dropna(subset="ref_insee")
        .groupBy(col("ref_insee").alias("city_code"))
        .agg(F.min("commune").alias("city_name"), F.max("surf_ha").alias("hectares"))
        .join(city_counts, "city_code", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "city_code",
            "city_name",
            *count_cols,
            "try_divide(accessible_stops, stop_count) AS accessible_share",
            "if(hectares > 0, 100 * stop_count / hectares, NULL) AS stops_per_km2",
        )
    )


def compute_line_coverage(dim_stop: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count bridge table rows, stops, accessible stops and cities per line."""
    coverage = (
        bridge.distinct()
        .join(_get_stop_cities(dim_stop), "stop_id")
        .groupBy("line_id")
        .agg(*_build_stop_count_aggs(), count_distinct("city_code").alias("city_count"))
    )
    return (
        bridge.groupBy("line_id")
        .agg(count("*").alias("bridge_rows"))
        .join(coverage, "line_id")
    )


def _any_accessible() -> Column:
    return bool_or(col("pmr_access") == ACCESSIBLE).alias("accessible")


def _get_stop_cities(dim_stop: DataFrame) -> DataFrame:
    return (
        dim_stop.dropna(subset="stop_id")
        .groupBy("stop_id", "city_code")
        .agg(_any_accessible())
    )


def _build_stop_count_aggs() -> list[Column]:
    return [
        count_distinct("stop_id").alias("stop_count"),
        count_distinct(when(col("accessible"), col("stop_id"))).alias(
            "accessible_stops"
        ),
    ]


def count_pending_changes(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare the stop dimension with its staging view per city: row counts and stops added, removed or kept."""
    combined = stored.selectExpr(
        "city_code", "stop_id", "1 AS in_table", "0 AS in_view"
    ).union(staged.selectExpr("city_code", "stop_id", "0", "1"))
    change_conditions = {
        "stops_gained": "in_table = 0",
        "stops_lost": "in_view = 0",
        "stops_kept": "least(in_table, in_view) > 0",
    }
    return (
        combined.groupBy("city_code", "stop_id")
        .agg(*(F.sum(name).alias(name) for name in ("in_table", "in_view")))
        .groupBy("city_code")
        .agg(
            F.sum("in_table").alias("table_rows"),
            F.sum("in_view").alias("view_rows"),
            *(
                expr(f"count_if(stop_id IS NOT NULL AND {condition}) AS {name}")
                for name, condition in change_conditions.items()
            ),
        )
    )
