"""Tests for Hilbert curve keys and Hilbert-ordered sequence packing."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from ridelake.llm import jobs
from ridelake.llm.hilbert import compute_hilbert_keys
from ridelake.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import EDGE_CASE_ROWS, frame, generate_text, sample_rows
from tests.support import assert_rows_equal, collect_rows, get_sample_dir, settings


def collect_sorted_pieces(pieces_df) -> list[dict]:
    return sorted(
        pieces_df.toArrow().to_pylist(),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_exactly_once_without_gaps(spark, vocabulary, tokenizer):
    pieces = collect_sorted_pieces(
        pack_documents(
            frame(spark, EDGE_CASE_ROWS),
            vocabulary,
            sequence_tokens=100,
            separator_id=70_000,
        )
    )
    documents, position = [], 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 100)
        assert 0 < piece["length"] == len(piece["ids"]) // 4 <= 100 - piece["offset"]
        if piece["start"] == 0:
            documents.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece["ids"], "<u4").tolist())
        position += piece["length"]
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 70_000])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        documents,
        [(doc_id, len(token_ids), token_ids) for doc_id, token_ids in expected],
    )
    assert [piece["curve_key"] for piece in pieces] == sorted(
        piece["curve_key"] for piece in pieces
    )


def test_packing_clusters_documents_by_topic(spark, vocabulary):
    rng = random.Random(2)
    topics = [
        "tram bus stop line fare",
        "flour sugar oven bake salt",
        "star moon orbit comet sky",
        "river lake shore boat",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 4].split(), k=80)))
        for doc_id in range(200)
    ]
    doc_order = [
        piece["doc_id"]
        for piece in collect_sorted_pieces(
            pack_documents(frame(spark, rows), vocabulary)
        )
    ]
    assert sum(a % 4 != b % 4 for a, b in itertools.pairwise(doc_order)) < 20


def test_packing_duplicate_rows_avoids_skew_and_is_deterministic(spark, vocabulary):
    docs_df = frame(
        spark,
        [(1, generate_text(1, 200))] * 900
        + [(seed, generate_text(seed, 200)) for seed in range(2, 300)],
    )
    pieces_df = pack_documents(docs_df, vocabulary).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_rows(pieces_df)
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 3
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        assert_rows_equal(
            pack_documents(docs_df.repartition(3), vocabulary),
            [row[:-1] for row in rows],
        )


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 0, 9, 9, 9, 9, 9]), (11, [257, 257, 257, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, last
):
    pieces_df = pack_documents(
        frame(spark, [(7, " a" * words)]), vocabulary, sequence_tokens=8
    )
    assert_rows_equal(
        assemble_sequences(pieces_df, sequence_tokens=8, pad_id=9),
        [
            (0, 8, np.full(8, 257, "<u4").tobytes(), [7], [0]),
            (1, words - 7, np.array(last, "<u4").tobytes(), [7], [0]),
        ],
    )


def test_empty_input(spark, vocabulary):
    assert collect_rows(pack_documents(frame(spark, []), vocabulary)) == []


def test_sample_checksums(spark, tokenizer):
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    pieces = collect_rows(jobs.packing_layout(spark, get_sample_dir()))
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids_by_doc.values()))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array(token_ids_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
