"""Line network topology: line overlap, connected components, snapshot diffs and cluster centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    grouping,
    when,
)

from ridelake.functions.values import first_match
from ridelake.operators import centrality, graphs
from ridelake.operators.merge import union_labelled
from ridelake.operators.similarity import overlapping_sets
from ridelake.operators.skew import prepare_for_skew_join
from ridelake.workspace import pin


def get_line_memberships(line_clusters: DataFrame) -> DataFrame:
    """Return the distinct (``line_id``, ``cluster_code``) pairs, materialised for reuse."""
    return pin(
        line_clusters.selectExpr("line_id", "code AS cluster_code").dropna().distinct()
    )


def compute_line_overlap(line_clusters: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard similarity and containment for line pairs sharing at least ``min_shared`` clusters."""
    memberships = get_line_memberships(line_clusters).toDF("set_id", "item")
    return overlapping_sets(memberships, min_shared).selectExpr(
        "set_id AS line_id",
        "other_id AS other_line_id",
        "shared AS shared_clusters",
        "shared / (size + other_size - shared) AS jaccard",
        "shared / least(size, other_size) AS containment",
    )


def find_network_components(line_clusters: DataFrame) -> DataFrame:
    """Label each cluster with its connected ``component``, identified by the smallest cluster code in it."""
    memberships = get_line_memberships(line_clusters)
    # Model each line as a star graph around its smallest cluster code, so edges never outnumber memberships.
    hubs = memberships.groupBy("line_id").agg(F.min("cluster_code").alias("dst"))
    edges = memberships.withColumnRenamed("cluster_code", "src").join(
        prepare_for_skew_join(hubs), "line_id"
    )
    labelled_memberships = pin(
        graphs.with_component(memberships, "cluster_code", edges)
    )
    component_sizes = labelled_memberships.groupBy("component").agg(
        count_distinct("cluster_code").alias("component_clusters"),
        count_distinct("line_id").alias("component_lines"),
    )
    clusters = labelled_memberships.select("cluster_code", "component").distinct()
    return clusters.join(prepare_for_skew_join(component_sizes), "component").select(
        "cluster_code", *component_sizes.columns
    )


def compute_cluster_pagerank(
    line_clusters: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each cluster's PageRank, weighting edges by the number of lines that use them."""
    edges = _build_edges(line_clusters)
    return _join_node_degrees(edges, centrality.pagerank(edges, iterations))


def compute_cluster_betweenness(line_clusters: DataFrame) -> DataFrame:
    """Compute each cluster's betweenness centrality: the fraction of shortest paths through it."""
    edges = _build_edges(line_clusters)
    return _join_node_degrees(edges, centrality.betweenness(edges))


def diff_line_stops(old_stops: DataFrame, new_stops: DataFrame) -> DataFrame:
    """Return the stops added, removed or changed on each line between two line-stop snapshots.

    Only lines present in both are compared, so a failed request is not mistaken for a line closure.
    """
    key_columns = ["line_id", "stop_id"]
    snapshots = {
        side: df.selectExpr("line_id", "id AS stop_id", "name", "lat", "lon").dropna(
            subset="stop_id"
        )
        for side, df in {"old": old_stops, "new": new_stops}.items()
    }
    all_stops = union_labelled("side", snapshots)
    presence_flags = [
        bool_or(col("side") == side).alias(f"in_{side}") for side in snapshots
    ]
    common_lines = (
        all_stops.groupBy("line_id").agg(*presence_flags).filter("in_old AND in_new")
    )
    # One row per distinct name and per distinct position; a value in only one snapshot is a difference.
    grouped_values = all_stops.groupingSets(
        [[*key_columns, "name"], [*key_columns, "lat", "lon"]],
        *key_columns,
        "name",
        "lat",
        "lon",
    )
    in_both = col("in_old") & col("in_new")
    change_conditions = {
        "added": ~col("in_old"),
        "removed": ~col("in_new"),
        "changed": col("renamed") | col("moved"),
    }
    return (
        grouped_values.agg(*presence_flags, (grouping("name") == 0).alias("is_name"))
        .groupBy(*key_columns)
        .agg(
            bool_or("in_old").alias("in_old"),
            bool_or("in_new").alias("in_new"),
            expr("bool_or(is_name AND in_old != in_new) AS renamed"),
            expr("bool_or(NOT is_name AND in_old != in_new) AS moved"),
        )
        .join(prepare_for_skew_join(common_lines), "line_id", "semi")
        .select(
            *key_columns,
            first_match(change_conditions).alias("kind"),
            *(when(in_both, col(flag)).alias(flag) for flag in ("renamed", "moved")),
        )
        .dropna(subset="kind")
    )


def _build_edges(line_clusters: DataFrame) -> DataFrame:
    """Build bidirectional edges between consecutive clusters, with the line count as ``weight``."""
    cluster_sequences = (
        line_clusters.select("line_id", "way_order", "code").dropna().distinct()
    )
    directed_edges = cluster_sequences.withColumnRenamed("code", "src").join(
        cluster_sequences.selectExpr(
            "line_id", "way_order - 1L AS way_order", "code AS dst"
        ),
        ["line_id", "way_order"],
    )
    grouped_edges = graphs.symmetrise_edges(directed_edges).groupBy("src", "dst")
    return pin(grouped_edges.agg(count_distinct("line_id").alias("weight")))


def _join_node_degrees(edges: DataFrame, scores: DataFrame) -> DataFrame:
    degrees = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("neighbours")
    )
    return degrees.join(scores, "node").withColumnRenamed("node", "cluster_code")
