"""Jobs that run the operators on the tables in a data directory and return compact, verifiable results.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from ridelake.llm import (
    bpe,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    warc,
)
from ridelake.llm.labels import is_held_out
from ridelake.llm.vocabulary import Vocabulary
from ridelake.sources.tables import get_table_path
from ridelake.workspace import new_temp_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the third held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read_corpus_table(spark, data_dir), Vocabulary.load()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_temp_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "problem",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, comma-separated, with the best matching passage."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode(read_corpus_table(spark, data_dir), vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(btrim(to_json("ids"), lit("[]")), 256),
        }
    )
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and fitted trees."""
    docs = read_corpus_table(spark, data_dir)
    forest = quality_rules.fit_quality_rules(docs, training_labels(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_quality_rules(docs, forest)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    model = quality_classifier.fit_quality_model(docs, training_labels(spark, data_dir))
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the unobfuscated ones."""
    detections = pii.detect_pii(read_corpus_table(spark, data_dir))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    return detections.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of word bigrams."""
    docs = read_corpus_table(spark, data_dir)
    return near_dedup.find_near_duplicates(
        docs, near_dedup.MinHash(shingle_words=2)
    ).drop("text_hash")
