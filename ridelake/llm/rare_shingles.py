"""Prefix filtering to separate documents with shared content, such as a template, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from ridelake.operators.skew import join_with_salting
from ridelake.workspace import Scratch

_ROW_KEYS = ["group", "node", "text_hash"]
_SHINGLE_KEYS = ["group", "shingle"]


def find_rare_shingle_links(
    shingle_sets: DataFrame,
    threshold_percent: int,
    max_doc_frequency: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate edges (``a``, ``b``) within each group, and the unresolved nodes.

    ``shingle_sets`` has columns ``group``, ``node``, ``text_hash`` and ``shingles``. Every pair that meets
    the similarity threshold is either connected through the edges or includes an unresolved node.

    At threshold ``t``, at most ``(1 - t) / (1 + t)`` of the smaller set in such a pair is unshared, so any
    longer prefix includes a shared shingle. Each set's prefix holds its rarest shingles, and nodes containing
    them are linked. A set is unresolved if too few of its shingles occur in at most ``max_doc_frequency`` sets.
    """
    shingle_sets = scratch.pin(shingle_sets)
    prefix_length = f"bigint(size(shingles)) * {100 - threshold_percent} div {100 + threshold_percent} + 1"
    exploded = shingle_sets.selectExpr(
        *_ROW_KEYS, f"{prefix_length} AS needed", "explode(shingles) AS shingle"
    )
    frequencies = exploded.groupBy(*_SHINGLE_KEYS).agg(
        count("*").alias("owners"), F.min("node").alias("least")
    )
    rare_shingles = scratch.pin(
        join_with_salting(
            exploded, scratch.pin(frequencies), _SHINGLE_KEYS, "owners", "node"
        )
        .filter(col("owners") <= max_doc_frequency)
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy(*_ROW_KEYS).orderBy("owners", "shingle")
            ),
        )
    )
    shared_prefix_shingles = rare_shingles.filter("rank <= needed AND owners > 1")
    edges = rare_shingles.join(
        shared_prefix_shingles, _SHINGLE_KEYS, "semi"
    ).selectExpr("group", "node AS a", "least AS b")
    unresolved = (
        shingle_sets.join(rare_shingles.filter("rank = needed"), _ROW_KEYS, "anti")
        .select("group", "node")
        .distinct()
    )
    return edges, scratch.pin(unresolved)
