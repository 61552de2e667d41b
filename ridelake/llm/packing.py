"""Packing of documents into training sequences, ordered by a space-filling curve."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ridelake.llm.batches import map_rows, slice_text_batches
from ridelake.llm.documents import select_texts
from ridelake.llm.hilbert import HilbertCurve
from ridelake.llm.vocabulary import Vocabulary, WordEncoder
from ridelake.operators.skew import get_shuffle_partitions
from ridelake.workspace import pin

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)

_SORT_COLUMNS = ["curve_key", "id_order", "content", "row"]
_SLICE_BYTES = 6 << 20
_MIN_RANGE_TOKENS = 1 << 16
_MAX_RANGE_TOKENS = 1 << 25
_TOKENS_PER_WEIGHT = 2048


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_tokens: int = 1024,
    separator_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Concatenate tokenized documents in Hilbert curve order and split the stream into sequences.

    Adjacent documents therefore have similar words, and only the last sequence is short. Returns one
    row per document piece: ``length`` of the document's ``doc_tokens`` tokens from ``start``, placed
    at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as little-endian 32-bit integers.

    Each row is a document terminated by ``separator_id``, so a null or empty text yields only that id.
    Duplicate rows are each packed. Ties on the curve key are broken by document id, nulls first. The
    result does not depend on partitioning, and empty input gives empty output. A long text spans as
    many sequences as it needs, and other columns are ignored regardless of their names.

    Token ids are materialised once and shuffled once. Range bounds are computed from the keys alone,
    balance token counts, and may separate documents with the same curve key, so duplicates cause no skew.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    token_dtype = "<u2" if max(separator_id, *vocabulary.pieces()) < 1 << 16 else "<u4"
    texts = select_texts(docs, id_col, text_col)
    tokenized_docs = pin(
        _tokenize_with_sort_keys(texts, vocabulary, curve, separator_id, token_dtype),
        compression="zstd",
    )
    lower_bounds, token_offsets = _compute_range_bounds(tokenized_docs)

    def assign_range_ids(sort_keys: pa.Array) -> pa.Array:
        rows = zip(*(field.to_pylist() for field in sort_keys.flatten()))
        return pa.array(
            [bisect_right(lower_bounds, row) - 1 for row in rows], pa.int32()
        )

    def split_into_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for range_id, range_rows in groupby(rows, itemgetter(0)):
            position = token_offsets[range_id]
            for _, doc_id, curve_key, token_bytes in range_rows:
                ids = np.frombuffer(token_bytes, token_dtype).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence_id, offset = divmod(position + start, sequence_tokens)
                    piece = ids[start : start + sequence_tokens - offset]
                    yield doc_id, start, len(piece), len(
                        ids
                    ), sequence_id, offset, curve_key, piece.tobytes()
                    start += len(piece)
                position += len(ids)

    sorted_docs = (
        tokenized_docs.withColumn(
            "range", arrow_udf(assign_range_ids, "int")(struct(*_SORT_COLUMNS))
        )
        .repartitionById(max(len(lower_bounds), 1), "range")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    return map_rows(
        sorted_docs.select("range", "doc_id", "curve_key", "ids"),
        split_into_pieces,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ``ids``, ``doc_ids`` and their ``offsets``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(ids, 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_with_sort_keys(
    texts: DataFrame,
    vocabulary: Vocabulary,
    curve: HilbertCurve,
    separator_id: int,
    token_dtype: str,
) -> DataFrame:
    """Return the token ids and sort key columns of each document."""
    # Python workers cache broadcast values, so the encoder and its word cache are reused across tasks.
    worker_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    separator = np.array([separator_id], token_dtype).tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoded_docs = state["encoder"].encode_texts(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": curve.keys(encoded_docs),
                    "tokens": [len(ids) + 1 for ids in encoded_docs],
                    "ids": [
                        ids.astype(token_dtype).tobytes() + separator
                        for ids in encoded_docs
                    ],
                }
            )

    return texts.mapInArrow(
        tokenize_batches, "doc_id long, curve_key long, tokens long, ids binary"
    ).withColumns(
        {
            "id_order": coalesce("doc_id", lit(-(1 << 63))),
            "content": xxhash64("ids"),
            "row": monotonically_increasing_id(),
        }
    )


def _compute_range_bounds(tokenized_docs: DataFrame) -> tuple[list[tuple], list[int]]:
    """Return the lower-bound sort key and global token offset of each range partition."""
    total_tokens = tokenized_docs.agg(F.sum("tokens")).first()[0] or 1
    target_partitions = min(
        get_shuffle_partitions(tokenized_docs),
        math.ceil(total_tokens / _MIN_RANGE_TOKENS),
    )
    n_partitions = max(target_partitions, math.ceil(total_tokens / _MAX_RANGE_TOKENS))
    # The range partitioner balances row counts, so explode long documents to weight them by token count.
    steps = sequence(lit(0), col("tokens") - 1, lit(_TOKENS_PER_WEIGHT))
    ranges = sorted(
        tokenized_docs.select(*_SORT_COLUMNS, "tokens", explode(steps).alias("step"))
        .repartitionByRange(n_partitions, *_SORT_COLUMNS)
        .groupBy(spark_partition_id().alias("range"))
        .agg(
            F.min(struct(*_SORT_COLUMNS)), F.sum(when(col("step") == 0, col("tokens")))
        )
        .drop("range")
        .collect()
    )
    return [tuple(lower_bound) for lower_bound, _ in ranges], [
        0,
        *accumulate(n_tokens for _, n_tokens in ranges),
    ]
