"""Tests comparing word-table BPE encoding with the reference tokenizer run on full texts."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest

from ridelake.llm import bpe, jobs
from ridelake.llm.vocabulary import Vocabulary, WordEncoder, split_batch, split_words
from tests.llm.support import EDGE_CASE_ROWS, frame, get_physical_plan, sample_rows
from tests.support import assert_rows_equal, collect_rows, get_sample_dir, settings

# Synthetic fragments that cover every kind of word boundary.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ᠎ ​  　﻿",
    *".,;:!?\"#$(~'<|-7²×é中🚌́\x00",
    *("  ", "\n\n", " ", " ", "the", "It", "'s", "'ll", "s", "2024", "<|endoftext|>"),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 2000, 0])
def test_token_ids_match_reference_tokenizer(
    spark, vocabulary, tokenizer, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 2000)
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(1500), 100)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 200}):
        encoded_df = bpe.encode(
            frame(spark, rows), vocabulary, max_broadcast_bytes=max_broadcast_bytes
        )
        assert_rows_equal(
            encoded_df,
            [(doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in rows],
        )


@pytest.mark.parametrize("max_words", [1 << 20, 50])
def test_word_cache_does_not_change_token_ids(vocabulary, tokenizer, max_words):
    encoder = WordEncoder(vocabulary.definition, max_words)
    texts = generate_edge_case_texts(6000)
    for batch in (texts[:3000], [""], ["", "a", ""], texts[2000:]):
        actual = encoder.encode_texts(pa.array(["skipped", *batch])[1:])
        assert [ids.tolist() for ids in actual] == [
            encode_token_ids(tokenizer, text) for text in batch
        ]


def test_spark_and_python_word_splitting_match(spark):
    texts = [text for text in generate_edge_case_texts(3000) if text]
    python_words = split_batch(pa.array(texts)).to_pylist()
    assert_rows_equal(
        frame(spark, enumerate(texts)).select("doc_id", split_words("text")),
        enumerate(python_words),
    )


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = bpe.build_word_table(
        frame(spark, [(1, "to be, to be"), (2, "to be")]), vocabulary
    )
    assert_rows_equal(
        words_df.drop("ids"), [("to", 2), (" be", 3), (",", 1), (" to", 1)]
    )


def test_decode_matches_reference_tokenizer_without_shuffle(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    id_sequences = [
        [],
        list(range(50_257)),
        *(rng.choices(range(300), k=size) for size in range(60)),
    ]
    rows = [
        (None, None, "old"),
        (-1, [64, None, 99_999, 65], "old"),
        *((len(ids), ids, "old") for ids in id_sequences),
    ]
    encoded_df = spark.createDataFrame(rows, "`row` int, ids array<int>, text string")
    expected = [
        (len(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_sequences
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        decoded_df = bpe.decode(encoded_df, vocabulary)
        assert_rows_equal(decoded_df, [(None, ""), (-1, "ab"), *expected])
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded_df
    ) and "hashpartitioning" not in get_physical_plan(decoded_df)


def test_empty_input(spark, vocabulary):
    assert (
        collect_rows(bpe.decode(bpe.encode(frame(spark, []), vocabulary), vocabulary))
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_round_trip(spark, tokenizer):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        ids = encode_token_ids(tokenizer, text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(jobs.token_round_trip(spark, get_sample_dir()), expected)
