"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names or null values. Texts are never
truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import exact_dedup, near_dedup, packing, pii, quality_classifier
from ridelake.llm.jobs import read_corpus_table, training_labels
from ridelake.llm.vocabulary import Vocabulary
from ridelake.workspace import LoopState


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop low-quality documents.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are
    no labels, all documents are kept.
    """
    model = quality_classifier.fit_quality_model(docs, training_labels(spark, sf_dir))
    return quality_classifier.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Null and empty texts are treated as equal. Null ids sort last, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id per cluster.

    Texts with no words are always kept. A row with a null id is dropped only if a row with an id has
    the same shingles. Duplicate rows collapse to one.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.MinHash(shingle_words=5, threshold_percent=80)
    )


def redact_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed.

    All rows are kept, including duplicates, and null text stays null.
    """
    return pii.redact_pii(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into chunks that pack into 1,024-token sequences.

    All rows are packed, including duplicates. Null or empty text yields only the separator token.
    """
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    state = LoopState(first_stage(spark, read_corpus_table(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        state.advance(stage(spark, state.rows, sf_dir))
    return state.rows
