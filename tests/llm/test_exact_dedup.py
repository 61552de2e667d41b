"""Tests for exact deduplication and its hash index."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, count, count_distinct, lit, xxhash64

from ridelake.llm import jobs
from ridelake.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ridelake.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_arrow_table,
    assert_matches_corpus_sql,
    frame,
    get_physical_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows, get_sample_dir

WHITESPACE_VARIANTS = [
    (20, "a b"),
    (21, "a\t\r\n b"),
    (22, "a\nb"),
    (23, " a b"),
    (24, "A b"),
    (25, "a b"),
    (None, "a  b"),
]


def test_normalizes_only_whitespace(spark):
    assert_rows_equal(
        find_exact_duplicates(frame(spark, WHITESPACE_VARIANTS)).select(
            "doc_id", "keep_id", "group_size", "kept"
        ),
        [
            *((doc_id, 20, 4, doc_id == 20) for doc_id in (20, 21, 22, None)),
            *((doc_id, doc_id, 1, True) for doc_id in (23, 24, 25)),
        ],
    )


@pytest.mark.parametrize("key_bits", [63, 5, 1])
def test_handles_skewed_groups_and_hash_collisions(spark, tmp_path, key_bits):
    hot_key_rows = [
        (doc_id, generate_text(1) + " " * (1 + doc_id % 3))
        for doc_id in range(1000, 1300)
    ] + [(999, "again")] * 200
    rows = [
        *EDGE_CASE_ROWS,
        *WHITESPACE_VARIANTS,
        *hot_key_rows,
        *((seed, generate_text(seed // 2)) for seed in range(100, 500)),
    ]
    data_dir = write_corpus(tmp_path, documents=to_arrow_table(rows))
    flags_df = find_exact_duplicates(
        frame(spark, rows).repartition(4), key_bits=key_bits
    )
    assert_matches_corpus_sql(flags_df, EXACT_DUPLICATES_SQL, data_dir)
    deduplicated_df = drop_exact_duplicates(
        frame(spark, rows).repartition(4), key_bits=key_bits
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", xxhash64(coalesce("text", lit("")))),
        collect_rows(flags_df.filter("kept").select("doc_id", "text_hash")),
    )


def test_hash_directory_doubles_until_buckets_fit_size_limit(spark):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "lpad(id, 136, 'x') AS text")
    index = build_index(docs_df, bucket_bytes=6400)
    local_depths = dict(collect_rows(index.directory.slots))
    assert sorted(local_depths) == list(range(1 << index.directory.depth))
    assert (
        min(local_depths.values()) < max(local_depths.values()) == index.directory.depth
    )
    entries = collect_rows(index.entries.select("bucket", "key"))
    assert max(Counter(bucket for bucket, _ in entries).values()) <= 32
    for bucket, key in entries:
        assert key >> (63 - local_depths[bucket]) == bucket >> (
            index.directory.depth - local_depths[bucket]
        )


def test_resolves_hash_collisions_by_chaining(spark):
    entries_df = build_index(
        frame(spark, [(n, f"text {n % 10}") for n in range(30)]), key_bits=1
    ).entries
    assert_rows_equal(
        entries_df.groupBy("key", "chain")
        .agg(count("*"), count_distinct("keep_id"))
        .drop("key", "chain"),
        [(3, 1)] * 10,
    )


@pytest.mark.usefixtures("tight_limits")
def test_deduplication_preserves_columns_and_shuffles_once(spark):
    docs_df = (
        frame(spark, EDGE_CASE_ROWS)
        .withColumnsRenamed({"doc_id": "id", "text": "body"})
        .withColumn("text", lit(1))
    )
    deduplicated_df = drop_exact_duplicates(docs_df, id_col="id", text_col="body")
    assert deduplicated_df.columns == docs_df.columns
    assert get_physical_plan(deduplicated_df).count(" Exchange ") == 1
    assert_rows_equal(
        deduplicated_df.select("id", "body"),
        set(EDGE_CASE_ROWS) - {(2, ""), (None, None)},
    )


def test_empty_input(spark):
    assert collect_rows(drop_exact_duplicates(frame(spark, []))) == []


def test_sample_matches_sql(spark):
    assert_matches_corpus_sql(
        jobs.exact_copies(spark, get_sample_dir("sf0.01")),
        EXACT_DUPLICATES_SQL,
        get_sample_dir("sf0.01"),
    )
