"""Exact deduplication with an extendible hash index on shared storage, using built-in Spark functions.

Each text is hashed to a *key*. The *directory* maps the leading bits of a key to a bucket, and doubles
until no bucket overflows. Each partition (the ``owner`` column) covers a range of buckets, compares texts
with the same key byte for byte, and resolves collisions by chaining. A hash alone never decides equality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    dense_rank,
    expr,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ridelake.llm.documents import (
    get_first_row_per_group,
    sanitise_text,
    build_tiebreak_key,
    select_texts,
)
from ridelake.operators.skew import get_shuffle_partitions
from ridelake.workspace import LoopState, Scratch, pin

# The directory has at most 2**20 slots and at most 65,536 keys are hot, so both can be broadcast.
_MAX_DEPTH = 20
_MAX_HOT_KEYS = 65_536
_MIN_HOT_COPIES = 64
_BUCKET_BYTES = 8 << 20
_BUCKETS_PER_PARTITION = 8
_MIN_KEYS_PER_BUCKET = 16
_ENTRY_BYTES = 64

_RESULT_COLUMNS = [
    "doc_id",
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
    "text_hash",
]


@dataclass(frozen=True)
class HashDirectory:
    """Maps each ``slot`` (the leading ``depth`` bits of a key) to the ``local_depth`` of its bucket."""

    slots: DataFrame
    depth: int
    key_bits: int

    def locate(self, keyed: DataFrame) -> DataFrame:
        """Add the ``bucket`` of each ``key``. A bucket's id is the first slot that points to it."""
        buckets = self.slots.select("slot", self._bucket().alias("bucket"))
        slot = shiftright("key", self.key_bits - self.depth)
        return (
            keyed.withColumn("slot", slot).join(broadcast(buckets), "slot").drop("slot")
        )

    def doubled_slots(self, overflowing_buckets: DataFrame) -> DataFrame:
        """Return the slots at ``depth + 1``. Overflowing buckets split; the others get twice the slots."""
        splits = broadcast(overflowing_buckets.select("bucket", lit(1).alias("split")))
        flagged_slots = self.slots.withColumn("bucket", self._bucket()).join(
            splits, "bucket", "left"
        )
        return flagged_slots.selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + ifnull(split, 0) AS local_depth",
        )

    def _bucket(self) -> Column:
        return expr(
            f"shiftleft(shiftright(slot, {self.depth} - local_depth), {self.depth} - local_depth)"
        )


@dataclass(frozen=True)
class HashIndex:
    """A materialised directory and one entry per row. Equal texts share ``key`` and ``chain`` position."""

    directory: HashDirectory
    entries: DataFrame


@dataclass(frozen=True)
class _BucketPartitioner:
    """Range-partitions the buckets of a directory into ``count`` partitions."""

    directory: HashDirectory
    count: int

    def deal(self, keyed: DataFrame) -> DataFrame:
        """Repartition rows by their bucket's ``owner``, salting ``hot`` rows across all partitions."""
        salted_partition = pmod(
            xxhash64("doc_id", spark_partition_id()), lit(self.count)
        )
        range_partition = shiftright(col("bucket") * self.count, self.directory.depth)
        partition_id = (
            when(col("hot"), salted_partition).otherwise(range_partition).cast("int")
        )
        return (
            self.directory.locate(keyed)
            .withColumn("owner", partition_id)
            .repartitionById(self.count, "owner")
        )


def build_index(
    docs: DataFrame,
    *,
    bucket_bytes: int = _BUCKET_BYTES,
    key_bits: int = 63,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> HashIndex:
    """Build a hash index over all texts, scanning them twice and shuffling them once.

    Buckets hold ``bucket_bytes`` of text, or less if that would leave tasks idle. Rows with a hot key
    are salted across all partitions, and only one representative per partition is compared in the merge.
    """
    keyed = (
        select_texts(docs, id_col, text_col)
        .select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            collapse_whitespace("text").alias("text"),
        )
        .withColumn("key", _compute_hash_key(key_bits))
    )
    partitioner, hot_keys = _plan_partitions(keyed, bucket_bytes, key_bits)
    entries = pin(
        _deduplicate_partitions(partitioner.deal(_flag_hot_keys(keyed, hot_keys)))
    )
    columns = ["bucket", "key", "chain", *_RESULT_COLUMNS]
    merged = _merge_hot_key_results(entries.filter("hot")).select(columns)
    return HashIndex(
        partitioner.directory,
        entries.filter("NOT hot").select(columns).unionByName(merged),
    )


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Group rows with equal text and flag the row to keep in each group.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
    empty. Returns ``doc_id``, ``keep_id`` (the smallest id in the group), ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and ``text_hash`` of the original text.

    Exactly one row per group is kept, even if rows are identical. Null ids sort last. Empty input gives
    an empty result. ``options`` are passed to ``build_index`` and never change the result. Texts are
    compared in full regardless of length, and other columns are ignored regardless of their names.
    """
    return build_index(docs, **options).entries.select(_RESULT_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    bucket_bytes: int = _BUCKET_BYTES,
    key_bits: int = 63,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged regardless of name.

    Ties between rows with the same id and text are broken by ordering on the remaining columns.

    Full rows are partitioned by key and deduplicated within each partition, so the corpus is shuffled
    once and needs no join to a results table. Rows with a hot key are deduplicated map-side, at the
    cost of an extra scan, so each task shuffles only its first row per text.
    """
    text = sanitise_text(col("row")[text_col])
    order_by = [
        asc_nulls_last("doc_id"),
        xxhash64(text),
        build_tiebreak_key(docs, text_col),
    ]
    keyed = (
        docs.select(col(id_col).cast("long").alias("doc_id"), struct("*").alias("row"))
        .withColumn("text", collapse_whitespace(text))
        .withColumn("key", _compute_hash_key(key_bits))
    )
    partitioner, hot_keys = _plan_partitions(keyed, bucket_bytes, key_bits)
    partitioned = partitioner.deal(
        _flag_hot_keys(keyed, hot_keys).filter("NOT hot").drop("text")
    )
    # Recompute the normalised text, only for non-unique keys, to avoid shuffling it alongside the row.
    is_duplicate_key = F.count("*").over(Window.partitionBy("owner", "key")) > 1
    normalised = partitioned.withColumn("shared", is_duplicate_key).withColumn(
        "text", when(col("shared"), collapse_whitespace(text))
    )
    deduplicated = get_first_row_per_group(
        normalised, ["owner", "key", "text"], order_by
    ).select("row")
    if not hot_keys.isEmpty():
        deduplicated = deduplicated.union(
            get_first_row_per_group(
                keyed.join(hot_keys, "key"), ["key", "text"], order_by
            ).select("row")
        )
    return deduplicated.select("row.*")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces are skipped for speed."""
    return regexp_replace(
        text, r"[\x20\t\n\x0B\f\r](?:[\x20\t\n\x0B\f\r]++|(?<! ))", " "
    )


def _compute_hash_key(key_bits: int) -> Column:
    if not 1 <= key_bits <= 63:
        raise ValueError("key_bits must be from 1 to 63")
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits)


def _plan_partitions(
    keyed: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[_BucketPartitioner, DataFrame]:
    """Derive a partitioner and the hot keys (materialised, with a broadcast hint) from per-key statistics."""
    with Scratch(keyed.sparkSession) as scratch:
        key_bytes = F.sum(octet_length("text").cast("long") + _ENTRY_BYTES)
        key_stats = scratch.pin(
            keyed.groupBy("key").agg(
                F.count("*").alias("copies"), key_bytes.alias("bytes")
            )
        )
        n_rows, total_bytes = (
            value or 1
            for value in key_stats.agg(F.sum("copies"), F.sum("bytes")).first()
        )
        n_partitions = max(
            get_shuffle_partitions(keyed),
            math.ceil(total_bytes / (_BUCKETS_PER_PARTITION * bucket_bytes)),
        )
        is_hot = (col("copies") > max(_MIN_HOT_COPIES, 2 * n_rows // _MAX_HOT_KEYS)) | (
            col("bytes") > max(bucket_bytes, 2 * total_bytes // _MAX_HOT_KEYS)
        )
        capacity = min(bucket_bytes, total_bytes / min(2 * n_partitions, n_rows))
        directory = _grow_directory(
            key_stats.filter(~is_hot), total_bytes, capacity, key_bits, scratch
        )
        return _BucketPartitioner(directory, n_partitions), broadcast(
            pin(key_stats.filter(is_hot).select("key"))
        )


def _flag_hot_keys(keyed: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return keyed.join(hot_keys.withColumn("hot", lit(True)), "key", "left").fillna(
        {"hot": False}
    )


def _grow_directory(
    key_stats: DataFrame,
    total_bytes: int,
    capacity: float,
    key_bits: int,
    scratch: Scratch,
) -> HashDirectory:
    """Double the directory until every bucket fits, starting from the largest size certain to overflow."""
    max_depth = min(_MAX_DEPTH, key_bits)
    depth = min(int(math.log2(total_bytes / capacity)), max_depth)
    slots = LoopState(
        key_stats.sparkSession.range(1 << depth).selectExpr(
            "id AS slot", f"{depth} AS local_depth"
        )
    )
    # Cap each key's size: splitting cannot shrink a long text, so a few must not force repeated doubling.
    capped_bytes = F.sum(least("bytes", lit(capacity / _MIN_KEYS_PER_BUCKET)))
    while depth < max_depth:
        directory = HashDirectory(slots.rows, depth, key_bits)
        bucket_sizes = (
            directory.locate(key_stats)
            .groupBy("bucket")
            .agg(capped_bytes.alias("load"))
        )
        overflowing_buckets = scratch.pin(bucket_sizes.filter(col("load") > capacity))
        if overflowing_buckets.isEmpty():
            break
        slots.advance(directory.doubled_slots(overflowing_buckets))
        depth += 1
    return HashDirectory(slots.rows, depth, key_bits)


def _deduplicate_partitions(partitioned: DataFrame) -> DataFrame:
    """Flag duplicates within each partition in one sort. Only kept rows of hot keys retain ``text``."""
    text_window = Window.partitionBy("owner", "key", "text").orderBy(
        asc_nulls_last("doc_id"), "text_hash"
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = partitioned.withColumns(
        {
            "keep_id": F.min("doc_id").over(unbounded_window),
            "group_size": F.count("*").over(unbounded_window),
            "kept": row_number().over(text_window) == 1,
        }
    )
    key_window = Window.partitionBy("owner", "key").orderBy("text")
    chained = flagged.withColumn("chain", dense_rank().over(key_window))
    return chained.withColumns(
        {
            "text_sha256": sha2("text", 256),
            "text": when(col("hot") & col("kept"), col("text")),
        }
    )


def _merge_hot_key_results(entries: DataFrame) -> DataFrame:
    """Merge the per-partition deduplication results of hot keys into global results."""
    join_keys = ["key", "owner", "chain"]
    groups = (
        entries.filter("kept")
        .groupBy("key", "text")
        .agg(
            F.min(struct(isnull("keep_id"), "keep_id", "text_hash", "owner")).alias(
                "best"
            ),
            F.sum("group_size").alias("whole_size"),
            collect_list(struct("owner", "chain")).alias("shares"),
        )
        .withColumn(
            "whole_chain", row_number().over(Window.partitionBy("key").orderBy("text"))
        )
        .select("key", "best", "whole_size", "whole_chain", inline("shares"))
    )
    return entries.join(groups, join_keys).withColumns(
        {
            "keep_id": col("best.keep_id"),
            "group_size": col("whole_size"),
            "kept": col("kept") & (col("owner") == col("best.owner")),
            "chain": col("whole_chain"),
        }
    )
