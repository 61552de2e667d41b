"""Tests for the batching helpers that limit Python worker memory usage."""

import platform
import re
from pathlib import Path

import pyarrow as pa
import pytest

from ridelake.llm import batches
from ridelake.llm.vocabulary import WordEncoder
from tests.support import settings

MEGABYTE = 1 << 20


def test_limits_arrow_batch_size_for_long_texts(spark):
    def count_rows(input_batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in input_batches)

    texts_df = spark.range(12, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {MEGABYTE}) AS text"
    )
    with settings(spark, {batches.MAX_BATCH_BYTES: 64 * MEGABYTE}):
        spark.conf.unset(batches.MAX_BATCH_BYTES)
        batches.limit_batch_bytes(spark)
        batch_sizes = [
            size for (size,) in texts_df.mapInArrow(count_rows, "rows long").collect()
        ]
    assert sum(batch_sizes) == 12 and max(batch_sizes) <= 5


def test_preserves_configured_batch_limit(spark):
    with settings(spark, {batches.MAX_BATCH_BYTES: 12_345}):
        batches.limit_batch_bytes(spark)
        assert spark.conf.get(batches.MAX_BATCH_BYTES) == "12345"


def test_slice_ends_with_text_that_reaches_size_limit():
    batch = pa.record_batch({"text": ["abc", "def", "", "g" * 20, "h"]})
    slices = [
        part["text"].to_pylist()
        for part in batches.slice_text_batches([batch, batch[:0]], 4)
    ]
    assert slices == [["abc", "def"], ["", "g" * 20], ["h"]]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="needs a C heap that can be trimmed"
)
def test_worker_memory_is_stable_across_tasks(vocabulary):
    words = pa.record_batch(
        {"word": [str(number) for number in range(10**9, 10**9 + 12_000)]}
    )

    @batches.releasing_memory
    def encode_batches(input_batches):
        encoder = WordEncoder(vocabulary.definition)
        for batch in input_batches:
            yield pa.record_batch({"ids": encoder.encode_words(batch["word"])})

    def measure_rss_after_tasks(num_tasks: int) -> int:
        for _ in range(num_tasks):
            assert sum(map(len, encode_batches([words]))) == len(words)
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    baseline_rss = measure_rss_after_tasks(2)
    assert measure_rss_after_tasks(6) - baseline_rss < 10 * MEGABYTE
