"""Geospatial and graph analysis jobs for the transit network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.analytics import geography, routing, topology
from ridelake.plans.dataset import Dataset


def line_leg_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between consecutive clusters of each line, in three units."""
    return geography.compute_leg_distances(Dataset(spark, data_dir).line_clusters)


def nearby_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of stops within 300 metres of each other as transfer candidates."""
    return geography.find_nearby_stops(Dataset(spark, data_dir).line_stops)


def walkable_stop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into interchange areas connected by short walks, regardless of name or network."""
    return geography.group_walkable_stops(Dataset(spark, data_dir).line_stops)


def nearest_accessible_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest wheelchair-accessible stop within 1 km of each non-accessible stop."""
    return geography.find_nearest_accessible_stops(Dataset(spark, data_dir).known_stops)


def city_stop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops, lines and accessible stops for all municipalities, including unserved ones."""
    data = Dataset(spark, data_dir)
    return geography.compute_city_coverage(
        data.cities, data.known_stops, data.line_stops, data.dim_line
    )


def line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lines that share a corridor of at least three clusters."""
    return topology.compute_line_overlap(Dataset(spark, data_dir).line_clusters)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network graph."""
    return topology.find_network_components(Dataset(spark, data_dir).line_clusters)


def cluster_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cluster's structural importance in the line network using PageRank."""
    return topology.compute_cluster_pagerank(Dataset(spark, data_dir).line_clusters)


def approx_cluster_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's betweenness centrality to identify bottlenecks."""
    return topology.compute_cluster_betweenness(Dataset(spark, data_dir).line_clusters)


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the main interchange to each cluster."""
    return routing.compute_min_rides(Dataset(spark, data_dir).line_clusters)


def fastest_ride_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum in-vehicle time from the main interchange to each cluster, excluding waits."""
    data = Dataset(spark, data_dir)
    return routing.compute_min_ride_times(data.stop_times, data.line_stops)


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute isochrones: each day's earliest arrivals when leaving the main interchange at 07:00."""
    data = Dataset(spark, data_dir)
    return routing.compute_earliest_arrivals(
        data.stop_times, data.trips, data.service_dates, data.line_stops
    )
