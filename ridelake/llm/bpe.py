"""Byte-level BPE as DataFrame operations, encoding each distinct word in the corpus only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from ridelake.llm.batches import (
    get_string_buffers,
    limit_batch_bytes,
    get_list_offsets,
    releasing_memory,
    slice_text_batches,
)
from ridelake.llm.documents import select_texts
from ridelake.llm.vocabulary import Vocabulary, WordEncoder, split_batch, split_words
from ridelake.operators.skew import prepare_for_skew_join
from ridelake.workspace import pin

_SLICE_BYTES = 4 << 20
_IDS_PER_ROW = 8


def build_word_table(
    texts: DataFrame, vocabulary: Vocabulary, min_count: int = 1
) -> DataFrame:
    """Return each ``word`` seen at least ``min_count`` times in ``text``, with its ``uses`` and token ``ids``."""
    definition_bc = texts.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(definition_bc.value)
            yield batch.append_column("ids", encoder.encode_words(batch["word"]))

    words = texts.select(explode(split_words("text")).alias("word"))
    word_counts = (
        words.groupBy("word")
        .agg(count("*").alias("uses"))
        .filter(col("uses") >= min_count)
    )
    return word_counts.mapInArrow(
        releasing_memory(encode_words), "word string, uses long, ids array<int>"
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    min_table_uses: int = 2,
    max_broadcast_bytes: int = 128 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizer with no special tokens added.

    The most frequent words, up to ``max_broadcast_bytes`` of the word table, are broadcast and looked
    up map-side, so a frequent word is never a shuffle key. If the table is larger, the remaining words
    are resolved with a shuffle join, and the texts are shuffled once to attach the results.

    Words seen fewer than ``min_table_uses`` times bypass the table and are encoded inline. By default
    each is still encoded only once; a higher value trades repeated encoding for a smaller table.
    Sets an Arrow batch byte limit if the session has none, see ``limit_batch_bytes``.

    Null or empty text produces no tokens. Null and duplicate document ids and duplicate rows are
    preserved, a literal special token in the text maps to its id, and empty input gives empty output.
    Text is never truncated, and other columns are ignored regardless of their names.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = select_texts(docs, id_col, text_col)
    table = pin(build_word_table(texts, vocabulary, min_table_uses))
    is_frequent, all_words_fit = _build_frequent_word_filter(table, max_broadcast_bytes)
    frequent_words = table.filter(is_frequent).select("word", "ids").toArrow()
    sc = docs.sparkSession.sparkContext
    frequent_bc = sc.broadcast(
        [column.combine_chunks() for column in frequent_words.columns]
    )
    definition_bc = sc.broadcast(vocabulary.definition)

    def encode_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or WordEncoder(definition_bc.value)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": _ids(batch, *frequent_bc.value, encoder),
                }
            )

    input_df = (
        texts
        if all_words_fit
        else _add_rare_word_ids(texts, table.filter(~is_frequent), frequent_bc)
    )
    return input_df.mapInArrow(
        releasing_memory(encode_texts), "doc_id long, ids array<int>"
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace each row's token ids with the decoded text, including special tokens.

    Ids are broadcast-joined to the fixed-size table of vocabulary pieces. This keeps each row's ids
    contiguous and in order, so the text can be reassembled without a shuffle.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 bytes
    become U+FFFD. Other columns are preserved, but an existing ``text_col`` is overwritten.
    """
    pieces = vocabulary.pieces()
    arrow_table = pa.table(
        {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
    )
    table = broadcast(pin(encoded.sparkSession.createDataFrame(arrow_table)))
    passthrough_cols = [
        name for name in encoded.columns if name not in (ids_col, text_col)
    ]
    # The leading constant keeps the struct from being empty.
    row = struct(
        lit(True),
        *(col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(passthrough_cols)),
    )
    # Exploding into chunks and joining once per chunk position is much cheaper than one row per id.
    ids = col(ids_col)
    starts = sequence(lit(1), greatest(size(ids), lit(1)), lit(_IDS_PER_ROW))
    chunks = posexplode(
        transform(starts, lambda start: F.slice(ids, start, _IDS_PER_ROW))
    )
    joined = encoded.select(row.alias("row"), chunks.alias("position", "run"))
    for i in range(_IDS_PER_ROW):
        joined = joined.withColumn("id", get("run", i)).join(
            table.toDF("id", f"piece{i}"), "id", "left"
        )
    concat_sql = " || ".join(f"ifnull(piece{i}, X'')" for i in range(_IDS_PER_ROW))
    tokens = joined.selectExpr(
        "if(position = 0, row, NULL) AS row", f"{concat_sql} AS piece"
    )
    schema = StructType([tokens.schema["row"]]).add("text", "string")
    decoded = tokens.mapInArrow(releasing_memory(_concat_row_pieces), schema)
    restored_cols = [
        col(f"row.c{i}").alias(name) for i, name in enumerate(passthrough_cols)
    ]
    return decoded.select(*restored_cols, col("text").alias(text_col))


def _build_frequent_word_filter(
    table: DataFrame, max_bytes: int
) -> tuple[Column, bool]:
    """Return a predicate for the most frequent words that fit in ``max_bytes``, and whether all words fit."""
    bucket_expr = floor(4 * log2("uses"))
    row_bytes = octet_length("word").cast("long") + 4 * size("ids") + 8
    for bucket, bucket_bytes in sorted(
        table.groupBy(bucket_expr).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return bucket_expr > bucket, False
    return lit(True), True


def _add_rare_word_ids(
    texts: DataFrame, rare_words: DataFrame, frequent_bc: Broadcast
) -> DataFrame:
    """Add a ``rare`` column with the position and token ids of each non-broadcast word in ``rare_words``."""
    keyed = texts.withColumn(
        "row", unhex(sha2(concat_ws(":", "doc_id", sha2("text", 256)), 224))
    )

    def find_rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            word_lists = split_batch(batch["text"])
            row_offsets = get_list_offsets(word_lists)
            rare_indices = np.flatnonzero(
                _lookup_word_ids(word_lists.values, *frequent_bc.value)[0] < 0
            )
            row_indices = np.searchsorted(row_offsets, rare_indices, side="right") - 1
            columns = [
                batch["row"].take(row_indices),
                rare_indices - row_offsets[row_indices],
                word_lists.values.take(rare_indices).cast(pa.string()),
            ]
            yield pa.record_batch(columns, names=["row", "position", "word"])

    occurrences = keyed.mapInArrow(
        releasing_memory(find_rare_words), "row binary, position long, word string"
    )
    matches_by_row = occurrences.join(rare_words, "word").groupBy("row")
    rare_ids = matches_by_row.agg(collect_set(struct("position", "ids")).alias("rare"))
    return keyed.join(prepare_for_skew_join(rare_ids), "row", "left").drop("row")


def _lookup_word_ids(
    words: pa.Array, known: pa.Array, known_ids: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's index (or -1) into the returned ids. Only the batch, the smaller side, is hashed."""
    dict_encoded = words.dictionary_encode()
    codes = pc.index_in(known, dict_encoded.dictionary.cast(known.type))
    ids = known_ids.filter(codes.is_valid())
    lookup_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    lookup_indices[codes.drop_null().to_numpy()] = np.arange(len(ids))
    return lookup_indices[dict_encoded.indices.to_numpy()], ids


def _ids(
    batch: pa.RecordBatch, known: pa.Array, known_ids: pa.Array, encoder: WordEncoder
) -> pa.ListArray:
    """Resolve each row's token ids from the broadcast words or its ``rare`` column, falling back to ``encoder``."""
    word_lists = split_batch(batch["text"])
    words = word_lists.values
    row_offsets = get_list_offsets(word_lists)
    lookup_indices, frequent_ids = _lookup_word_ids(words, known, known_ids)
    id_arrays = [frequent_ids]

    def assign_ids(word_indices: np.ndarray, ids: pa.Array) -> None:
        lookup_indices[word_indices] = sum(map(len, id_arrays)) + np.arange(
            len(word_indices)
        )
        id_arrays.append(ids.cast(known_ids.type))

    if "rare" in batch.column_names:
        positions, ids = batch["rare"].flatten().flatten()
        assign_ids(
            np.repeat(row_offsets[:-1], np.diff(get_list_offsets(batch["rare"])))
            + positions.to_numpy(),
            ids,
        )
    unmatched_indices = np.flatnonzero(lookup_indices < 0)
    assign_ids(unmatched_indices, encoder.encode_words(words.take(unmatched_indices)))
    word_ids = pa.concat_arrays(id_arrays).take(lookup_indices)
    return pa.ListArray.from_arrays(
        get_list_offsets(word_ids)[row_offsets], word_ids.flatten()
    )


def _concat_row_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the pieces from each non-null ``row`` up to the next, which may be in a later batch."""
    pending_row, pending_text = None, bytearray()
    for batch in batches:
        data, offsets = get_string_buffers(batch["piece"])
        starts = np.flatnonzero(batch["row"].is_valid().to_numpy(zero_copy_only=False))
        continuation, *texts = (
            part.tobytes() for part in np.split(data, offsets[starts])
        )
        pending_text += continuation
        if texts:
            rows = batch["row"].take(starts)
            if pending_row is not None:
                rows = pa.concat_arrays([pending_row, rows])
                texts = [pending_text, *texts]
            if len(texts) > 1:
                yield _build_decoded_batch(rows[:-1], texts[:-1])
            pending_row = rows.take([len(rows) - 1])
            pending_text = bytearray(texts[-1])
    if pending_row is not None:
        yield _build_decoded_batch(pending_row, [pending_text])


def _build_decoded_batch(rows: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": rows, "text": [text.decode(errors="replace") for text in texts]}
    )
