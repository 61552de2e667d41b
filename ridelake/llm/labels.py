"""Labelled examples for the quality models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic one-third holdout set used for evaluation."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def get_majority_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the majority ``label`` per ``doc_id``, dropping ties, null ids and values other than 0 and 1."""
    votes = labels.select(
        col(id_col).cast("long").alias("doc_id"),
        col(label_col).cast("double").alias("vote"),
    )
    return (
        votes.filter("doc_id IS NOT NULL AND vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("vote").alias("share"))
        .filter("share != 0.5")
        .selectExpr("doc_id", "int(share > 0.5) AS label")
    )


def sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Sampling reads only ids. If an id has several texts, the lexicographically smallest is used.
    """
    matched_labels = labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
