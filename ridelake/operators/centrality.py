"""Centrality measures for undirected graphs whose edges are listed in both directions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    xxhash64,
)

from ridelake.functions.values import null_to_zero
from ridelake.operators.graphs import STEPS_PER_CHECKPOINT
from ridelake.operators.merge import union_by_name
from ridelake.operators.skew import JoinSide, share_out, prepare_for_skew_join
from ridelake.workspace import Scratch, pin

# BFS levels go through every shuffle until they are checkpointed, so keep this interval short.
_BFS_LEVELS_PER_CHECKPOINT = 4

# Size partitions for this fraction of all (source, node) pairs, as a step holds only a few BFS levels.
_PAIRS_AT_ONCE = 0.25

# Standard error targets that determine how many sources to sample.
_TYPICAL_ERROR_TARGET = 0.005
_MAX_ERROR_TARGET = 0.01


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the weighted PageRank ``score`` per ``node``. ``edges`` must have a positive ``weight``."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = JoinSide(
        edges.join(prepare_for_skew_join(out_weights), "src").selectExpr(
            "src", "dst", "weight / total AS share"
        )
    )
    uniform_score = 1 / max(out_weights.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )

    scores = out_weights.select("src", lit(uniform_score).alias("score"))
    with Scratch(edges.sparkSession) as scratch:
        for step in range(iterations):
            if step and step % STEPS_PER_CHECKPOINT == 0:
                scores = scratch.pin(scores)
            scores = (
                transitions.joined_to(scores, "src")
                .groupBy("dst")
                .agg(new_score)
                .toDF("src", "score")
            )
        return pin(scores.withColumnRenamed("src", "node"))


def betweenness(edges: DataFrame, first_sources: int = 1024) -> DataFrame:
    """Return the ``betweenness`` centrality of each ``node``, normalised over ordered node pairs.

    Runs Brandes' algorithm from many sources in parallel, one BFS level at a time. Sources are
    sampled by hash, and more are added until the standard error is at most 0.005 for 99% of the
    nodes and 0.01 for all. The sample size does not grow with the graph, so the cost is linear in
    graph size. Results are exact for graphs with at most ``first_sources`` nodes.

    Each path is weighted by the node's distance from the source, to avoid overestimating the
    neighbours of sampled sources (Geisberger, Sanders and Schultes, "Better approximation of
    betweenness centrality").
    """
    names = edges.select(col("src").alias("name")).distinct()
    nodes = pin(names.withColumn("node", monotonically_increasing_id()))
    indexed_edges = edges.join(nodes.toDF("src", "node"), "src").join(
        nodes.toDF("dst", "next"), "dst"
    )
    # Self-loops carry existing rows forward, so each step reads its input only once.
    self_loops = nodes.selectExpr("node", "node AS next", "true AS stays")
    adjacency = JoinSide(
        self_loops.union(indexed_edges.selectExpr("node", "next", "false"))
    )

    node_count = max(nodes.count(), 2)
    batches = []
    sample_size = 0
    target_size = min(first_sources, node_count)
    while sample_size < target_size:
        sources = (
            nodes.orderBy(xxhash64("name"), "name")
            .limit(target_size)
            .offset(sample_size)
        )
        num_rows = math.ceil((target_size - sample_size) * node_count * _PAIRS_AT_ONCE)
        with Scratch(edges.sparkSession) as scratch:
            levels = _count_shortest_paths(adjacency, sources, num_rows, scratch)
            batches.append(pin(_sum_dependencies(adjacency, levels, num_rows, scratch)))
        totals = (
            union_by_name(batches)
            .groupBy("node")
            .agg(*_sum_columns("credit", "square"))
        )
        sample_size = target_size
        if (
            sample_size < node_count
            and (required := _estimate_sample_size(totals, sample_size, node_count))
            > sample_size
        ):
            target_size = min(math.ceil(1.25 * required), node_count)

    centrality = null_to_zero("credit") / (sample_size * (node_count - 1))
    return (
        nodes.join(totals, "node", "left")
        .select("name", centrality)
        .toDF("node", "betweenness")
    )


def _estimate_sample_size(
    totals: DataFrame, sample_size: int, node_count: int
) -> float:
    """Estimate how many sources are needed to meet the error targets, using the sample variance."""
    variance = (
        expr(f"(square - credit * credit / {sample_size}) / {sample_size - 1}")
        / (node_count - 1.0) ** 2
    )
    p99_variance, max_variance = totals.agg(
        percentile_approx(variance, 0.99), F.max(variance)
    ).first()
    size_with_replacement = max(
        p99_variance / _TYPICAL_ERROR_TARGET**2, max_variance / _MAX_ERROR_TARGET**2
    )
    return size_with_replacement / (1 + size_with_replacement / node_count)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_shortest_paths(
    adjacency: JoinSide, sources: DataFrame, num_rows: int, scratch: Scratch
) -> list[DataFrame]:
    """Count shortest ``paths`` per ``source`` and ``node``, returning a DataFrame per ``distance`` from 0.

    ``num_rows`` is the estimated row count per step. Rows are partitioned by source, so they stay
    in the same partition when ``adjacency`` is broadcast.
    """
    visited = scratch.pin(
        sources.selectExpr(
            "node AS source", "node", "0 AS distance", "1D AS paths", "false AS known"
        )
    )
    levels = [visited]
    while not visited.filter("NOT known").isEmpty():
        # In an undirected graph, any already visited neighbour is in one of the last two levels.
        visited = visited.filter(col("distance") >= len(levels) - 2)
        for _ in range(_BFS_LEVELS_PER_CHECKPOINT):
            visited = (
                adjacency.joined_to(visited, "node")
                .filter("stays OR NOT known")
                .transform(share_out, num_rows, "source")
                .groupBy("source", expr("next AS node"))
                .agg(
                    expr("min(if(stays, distance, distance + 1)) AS distance"),
                    expr("coalesce(max(if(stays, paths, NULL)), sum(paths)) AS paths"),
                    expr("max(stays) AS known"),
                )
            )
        visited = scratch.pin(visited)
        levels += [
            visited.filter(f"distance = {len(levels) + step}")
            for step in range(_BFS_LEVELS_PER_CHECKPOINT)
        ]
    return levels


def _sum_dependencies(
    adjacency: JoinSide, levels: list[DataFrame], num_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the sum (``credit``) and sum of squares (``square``) of source dependencies per ``node``.

    Dependencies propagate back towards the sources one BFS level at a time. Rows with a null
    source hold the running totals.
    """
    columns = ["source", "node", "distance", "paths", "0D AS credit", "0D AS square"]
    dependency = "2 * distance * paths * credit"
    accumulated = levels[-1].selectExpr(*columns)
    for step, level in enumerate(reversed(levels[:-1]), 1):
        propagated = adjacency.joined_to(accumulated, "node").filter(
            "stays OR source IS NOT NULL"
        )
        accumulated = (
            propagated.selectExpr(
                "if(stays, NULL, source) AS source",
                "next AS node",
                "0 AS distance",
                "0D AS paths",
                f"""CASE WHEN source IS NULL THEN credit WHEN stays THEN {dependency}
                    ELSE credit + 1 / (distance * paths) END AS credit""",
                f"if(stays, square + pow({dependency}, 2), 0) AS square",
            )
            .union(level.selectExpr(*columns))
            .transform(share_out, num_rows, "source", "node")
            .groupBy("source", "node")
            .agg(*_sum_columns("distance", "paths", "credit", "square"))
            .filter("paths > 0 OR source IS NULL")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            accumulated = scratch.pin(accumulated)
    return accumulated.filter("source IS NULL")
