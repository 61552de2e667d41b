"""Network dimensions and the bridge table between lines and stops.

A *cluster* is a group of stops that share a name. Conflicting source rows are preserved rather
than resolved, so that the key checks can report them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_distinct,
    create_map,
    current_timestamp,
    desc,
    isnull,
    lit,
    upper,
)

from ridelake import lookups
from ridelake.functions.geo import make_position
from ridelake.functions.ids import network_code
from ridelake.functions.values import first_match, lookup, plain_name, sql_literal
from ridelake.operators.skew import prepare_for_skew_join

HIERARCHY_SOURCES = ("line_stops", "stops", "line_clusters", "cities")

_STOP_HIERARCHY_SQL = f"""
    SELECT
        stop.id AS stop_id,
        upper(stop.name) AS stop_name,
        stop.lat AS latitude,
        stop.lon AS longitude,
        ifnull(try_element_at(:access_labels, wheelchair_boarding), '{lookups.ACCESS_UNKNOWN}') AS pmr_access,
        stop.clustergtfsid AS cluster_code,
        upper(area.name) AS cluster_name,
        try_cast(area.visible AS boolean) AS top_visible_cluster,
        area.lat AS cluster_latitude,
        area.lon AS cluster_longitude,
        ref_insee AS city_code,
        commune AS city_name,
        surf_ha AS city_surface,
        epci AS city_epci,
        bassin_air AS city_area,
        current_timestamp() AS integration_date
    FROM (SELECT DISTINCT id, name, lat, lon, clustergtfsid, city, cluster FROM {{line_stops}}) AS stop
    JOIN {{cities}} ON upper(stop.city) = upper(commune) AND ref_insee IS NOT NULL
    LEFT JOIN {{stops}} ON split_part(stop.id, ':', 2) = stop_code
    LEFT JOIN (SELECT DISTINCT id, code, city, name, visible, lat, lon FROM {{line_clusters}}) AS area
        ON stop.cluster = area.code
"""

_CLUSTER_COLUMNS = [
    "cluster_code",
    "cluster_name",
    "top_visible_cluster",
    "cluster_latitude",
    "cluster_longitude",
    "city_code",
    "city_name",
    "city_surface",
    "city_epci",
    "city_area",
]


def dim_line(
    lines: DataFrame,
    loaded_at: datetime | None = None,
    capacities: Mapping[str, int] = lookups.VEHICLE_CAPACITIES,
    network_names: Mapping[str, str] = lookups.NETWORK_NAMES,
) -> DataFrame:
    """Build the line dimension, enriching each line row with its vehicle capacity and network."""
    network = network_code(col("id"))
    return lines.select(
        col("gtfsid").alias("line_id"),
        col("shortname").alias("short_name"),
        col("longname").alias("long_name"),
        col("color").alias("line_color"),
        col("textcolor").alias("text_color"),
        col("mode").alias("transport_mode"),
        col("type").alias("transport_type"),
        lookup(col("type"), capacities, 0).alias("transport_capacity"),
        network.alias("reseau_code"),
        lookup(network, network_names, lookups.OTHER_NETWORK).alias("reseau_name"),
        _integration_date_column(loaded_at),
    )


def build_stop_hierarchy(
    line_stops: DataFrame,
    stops: DataFrame,
    line_clusters: DataFrame,
    cities: DataFrame,
    loaded_at: datetime | None = None,
    access_labels: Mapping[int, str] = lookups.ACCESS_LABELS,
) -> DataFrame:
    """Build the stop dimension, enriching each stop with its wheelchair access, cluster and city.

    Cities are joined on upper-cased name. Stops with no matching city are dropped, and a stop that
    matches several cities of the same name produces one row per match.
    """
    tables = dict(zip(HIERARCHY_SOURCES, (line_stops, stops, line_clusters, cities)))
    label_map = create_map(*map(lit, chain.from_iterable(access_labels.items())))
    hierarchy = line_stops.sparkSession.sql(
        _STOP_HIERARCHY_SQL, {"access_labels": label_map}, **tables
    )
    return hierarchy.withColumn("integration_date", _integration_date_column(loaded_at))


def build_stop_hierarchy_query(table_names: Mapping[str, str]) -> str:
    """Return the ``build_stop_hierarchy`` SQL for a view over the named ``HIERARCHY_SOURCES`` tables."""
    return _STOP_HIERARCHY_SQL.format_map(table_names).replace(
        ":access_labels", sql_literal(lookups.ACCESS_LABELS)
    )


def find_dropped_stops(line_stops: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the stops excluded from the dimension, with one row per stop and ``city`` value.

    ``suggested_city_code`` identifies the city that matches when accents and surrounding whitespace
    are ignored. A city that is listed but has no official code is reported as ``city_without_code``.
    """
    valid_cities = cities.dropna(subset=["ref_insee", "commune"])
    stops = line_stops.dropna(subset="id").groupBy(col("id").alias("stop_id"), "city")
    stops = stops.agg(count_distinct("line_id").alias("line_count"))
    matched_stops = stops.join(valid_cities, upper("city") == upper("commune"), "semi")
    normalised_cities = cities.groupBy(
        plain_name(col("commune")).alias("spelling")
    ).agg(
        F.min("ref_insee").alias("suggested_city_code"),
        collect_set(upper("commune")).alias("listed"),
    )
    drop_reasons = {
        "no_city": isnull("city"),
        "unknown_city": isnull("listed"),
        "city_without_code": isnull("suggested_city_code")
        | array_contains("listed", upper("city")),
    }
    return (
        stops.join(matched_stops, "stop_id", "anti")
        .withColumn("spelling", plain_name(col("city")))
        .join(prepare_for_skew_join(normalised_cities), "spelling", "left")
        .withColumn("reason", first_match(drop_reasons, otherwise="misspelt_city"))
        .select("stop_id", "city", "line_count", "reason", "suggested_city_code")
    )


def dim_cluster(hierarchy: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the cluster dimension, with one row for each city in which a cluster has stops."""
    return (
        hierarchy.select(*_CLUSTER_COLUMNS)
        .distinct()
        .select("*", _integration_date_column(loaded_at))
    )


def build_stop_line_bridge(
    line_stops: DataFrame, lines: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the line-stop pairs that match the ``lines`` and ``stops`` dimensions. Duplicates are kept."""
    return (
        line_stops.select("line_id", col("id").alias("stop_id"))
        .join(lines.select("line_id"), "line_id")
        .join(stops.select("stop_id"), "stop_id")
        .select("line_id", "stop_id")
    )


def get_positions_by_key(locations: DataFrame, key_col: str) -> DataFrame:
    """Return the minimum non-null ``position`` per key. Keys without a position are dropped."""
    positions = locations.select(key_col, make_position().alias("position")).dropna()
    return prepare_for_skew_join(
        positions.groupBy(key_col).agg(F.min("position").alias("position"))
    )


def get_clusters_by_stop_code(line_stops: DataFrame) -> DataFrame:
    """Return the ``cluster_code`` for each ``stop_code``, taking the minimum if rows conflict."""
    stop_clusters = line_stops.selectExpr("code AS stop_code", "cluster").dropna()
    return prepare_for_skew_join(
        stop_clusters.groupBy("stop_code").agg(F.min("cluster").alias("cluster_code"))
    )


def find_main_interchange(locations: DataFrame, cluster_col: str) -> DataFrame:
    """Return one row with the ``cluster_code`` served by the most lines, breaking ties by lowest code."""
    cluster_lines = (
        locations.select(col(cluster_col).alias("cluster_code"), "line_id")
        .dropna()
        .distinct()
    )
    ranked_clusters = (
        cluster_lines.groupBy("cluster_code")
        .count()
        .orderBy(desc("count"), "cluster_code")
    )
    return ranked_clusters.limit(1).select("cluster_code")


def _integration_date_column(loaded_at: datetime | None) -> Column:
    timestamp = current_timestamp() if loaded_at is None else lit(loaded_at)
    return timestamp.alias("integration_date")
