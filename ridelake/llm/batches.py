"""Helpers for processing Arrow record batches in Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridelake.llm.documents import sanitise_text

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2048


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    By default a batch holds up to 64 MB of text, and several copies of it are kept off-heap.
    """
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, _BATCH_BYTES)


def releasing_memory(function: BatchFunction) -> BatchFunction:
    """Wrap ``function`` to release the worker's freed memory to the OS before and after it runs.

    Workers are reused, and their allocators retain memory freed by earlier tasks. If a task chains a
    memory-heavy step and a light one, every worker would otherwise grow to the heavy step's footprint.
    """

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        yield from function(batches)
        _release_freed_memory()

    return wrapper


def apply_text_udf(
    function: Callable[[str], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``function`` to each text as an Arrow UDF, treating null as empty. Use tuples for struct results."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and run it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(sanitise_text(text))


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, buffering only a few megabytes of output."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in function(_iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                [len(value) for value in row if isinstance(value, (bytes, str))]
            )
            if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        byte_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their zero-based offsets, including the final end offset."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # Tokenizers and broadcast values are allocated on the C heap, which can only be trimmed with glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _BATCH_ROWS).columns
                )
            )
