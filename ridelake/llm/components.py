"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from ridelake.operators.skew import join_with_salting
from ridelake.workspace import LoopState, Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with the smallest node in its ``component``.

    Self-loops are ignored. Steps alternate until the graph is a set of stars, and the iteration count is
    roughly logarithmic in the longest path. No step adds edges or collects a node's neighbours: minima
    are aggregated map-side, and joins on high-degree nodes are salted. Every step is materialised, so
    losing an executor reruns only that executor's tasks.
    """
    state = LoopState(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    for step in cycle([_large_star, _small_star]):
        with Scratch(edges.sparkSession) as scratch:
            endpoints = state.rows.select(
                explode(array("high", "low")).alias("node"), "low"
            )
            nodes = scratch.pin(
                endpoints.groupBy("node").agg(
                    F.min("low").alias("least"), count("*").alias("degree")
                )
            )
            if nodes.filter("least < node AND degree > 1").isEmpty():
                break
            state.advance(step(state.rows, nodes).distinct())
    roots = (
        state.rows.select("low")
        .distinct()
        .selectExpr("low AS node", "low AS component")
    )
    return state.rows.toDF("node", "component").unionByName(roots)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_with_salting(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], "degree", "high"
    )
    return joined.selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_with_salting(
        edges, nodes.withColumnRenamed("node", "high"), ["high"], "degree", "low"
    )
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
