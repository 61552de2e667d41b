"""Near-duplicate detection using MinHash LSH, verified by exact Jaccard similarity of shingle sets.

1. Compute a MinHash signature for each text, and keep one representative per distinct shingle set.
2. Link documents that share an LSH bucket if their signatures are similar enough. The resulting
   connected components are *candidate components*, which are slightly larger than the true groups.
3. Verify links within each candidate component on the texts themselves. The components of the verified
   links are the result, so documents are never grouped on an estimate alone.

Thousands of documents may share a bucket only because they share boilerplate. Such a bucket skips the
signature check and is later split by rare shingles, which does not lose any links.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    first,
    length,
    octet_length,
    struct,
    xxhash64,
)

from ridelake.llm.batches import apply_text_udf
from ridelake.llm.components import connected_components
from ridelake.llm.documents import filter_kept_rows, select_texts
from ridelake.llm.group_links import Test, get_max_block_rows, find_spanning_links
from ridelake.llm.ngrams import hash_ngrams, sorted_unique, hash_words
from ridelake.llm.rare_shingles import find_rare_shingle_links
from ridelake.operators.skew import broadcast_if_small, join_with_salting
from ridelake.workspace import Scratch, pin

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"
_SHINGLES_PER_STEP = 512
_SIGNATURE_SLACK_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_rows)**bands``. With the
    defaults, this false negative rate is 5 in a million at 0.8, and 6 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold_percent <= 100
        ):
            raise ValueError("Sizes must be positive, and the threshold from 1 to 100")

    def sketch(self, text: str) -> tuple:
        """Return the shingle set's size, digest, signature (one byte per hash) and LSH bucket per band."""
        shingles = self.shingle_hashes(text)
        if not len(shingles):
            return 0, None, None, None
        multipliers, increments, band_weights = self._hash_functions
        values = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            hashed = values[start : start + _SHINGLES_PER_STEP] * multipliers
            hashed += increments
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        buckets = (
            (min_hashes * band_weights)
            .reshape(self.bands, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        signature = (min_hashes >> np.uint32(8)).astype(np.uint8).tobytes()
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            signature,
            buckets,
        )

    def signature_test(self, signatures: Sequence[bytes]) -> Test:
        """Return a test accepting pairs estimated at most five standard deviations below the threshold."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        n_hashes = matrix.shape[1]
        threshold = self.threshold_percent / 100
        min_matches = n_hashes * threshold - _SIGNATURE_SLACK_DEVIATIONS * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            matches = (matrix[candidates] == matrix[row]).view(np.uint8)
            return candidates[
                matches.sum(axis=1, dtype=np.min_scalar_type(n_hashes)) >= min_matches
            ]

        return filter_candidates

    def exact_test(self, texts: Sequence[str]) -> Test:
        """Return a test accepting pairs whose Jaccard similarity on unhashed shingles meets the threshold."""
        shingle_ids: dict[bytes, int] = {}
        shingle_sets = [
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in self._shingles(text)
                ],
                int,
            )
            for text in texts
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            row_mask = np.zeros(len(shingle_ids), bool)
            row_mask[shingle_sets[row]] = True
            hits = np.flatnonzero(
                row_mask[
                    np.concatenate(
                        [shingle_sets[other] for other in candidates.tolist()]
                    )
                ]
            )
            intersection = np.diff(
                np.searchsorted(hits, np.cumsum(sizes[candidates])), prepend=0
            )
            union = sizes[row] + sizes[candidates] - intersection
            return candidates[
                (intersection > 0)
                & (100 * intersection >= self.threshold_percent * union)
            ]

        return filter_candidates

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        word_hashes = hash_words(_words(text))
        return sorted_unique(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))
        ).view(np.int64)

    def _shingles(self, text: str) -> set[bytes]:
        words = _words(text)
        shifted = [
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted)))

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coefficients of the universal hashes ``a * x + b`` modulo 2**32 (``a`` odd), and band weights."""
        shape = 3, self.bands * self.band_rows
        a, b, weights = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        return (
            a.astype(np.uint32) | np.uint32(1),
            b.astype(np.uint32),
            weights | np.uint64(1),
        )


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of near-duplicate pairs.

    Documents are compared by the Jaccard similarity of their shingle sets. A shingle is ``shingle_words``
    consecutive words, split on ASCII whitespace and ASCII lower-cased; a shorter text is one shingle.
    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``kept`` (whether the row has that id) and ``text_hash``.

    A null or blank text has no shingles and is never linked. Rows that share an id are one document,
    with the links of all its texts. A row with a null id joins the component of an identical shingle set
    if there is one, and is otherwise kept with a null component. Empty input gives empty output. Texts
    are never truncated, and other columns are ignored regardless of their names.
    """
    texts = select_texts(docs, id_col, text_col)
    with Scratch(docs.sparkSession) as scratch:
        with_sketch = texts.withColumn(
            "sketch", apply_text_udf(minhash.sketch, _SKETCH_SCHEMA, "text")
        )
        sketches = scratch.pin(
            with_sketch.select(
                "doc_id", xxhash64("text").alias("text_hash"), "sketch.*"
            )
        )
        unique_sketches = scratch.pin(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in ("signature", "buckets")),
            )
        )
        components = _verify_candidate_components(
            _find_candidate_components(
                unique_sketches.filter("node IS NOT NULL"), minhash
            ),
            texts,
            minhash,
        )
        labels = unique_sketches.join(components, "node", "left").selectExpr(
            "digest", "copies", "ifnull(component, node) AS component_id"
        )
        labelled_docs = join_with_salting(
            sketches.filter("n_shingles > 0"),
            scratch.pin(labels),
            ["digest"],
            "copies",
            "doc_id",
        )
        blank_docs = sketches.filter("n_shingles = 0").withColumn(
            "component_id", col("doc_id")
        )
        return pin(
            labelled_docs.unionByName(blank_docs, allowMissingColumns=True).selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged. Repeated rows are deduplicated."""
    return filter_kept_rows(
        docs,
        find_near_duplicates(docs, minhash, id_col=id_col, text_col=text_col),
        id_col,
        text_col,
    )


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _find_candidate_components(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the connected components of pairs that share an LSH bucket and pass the signature test."""
    with Scratch(sketches.sparkSession) as scratch:
        bucketed_nodes = sketches.select(
            "node", xxhash64("digest").alias("who"), explode("buckets").alias("group")
        )
        bucket_stats = bucketed_nodes.groupBy("group").agg(
            count("*").alias("size"), struct(F.min("node"), bit_xor("who")).alias("who")
        )
        # Near duplicates collide in many bands, so deduplicate buckets that have the same members.
        by_membership = bucket_stats.filter("size > 1").groupBy("size", "who")
        unique_buckets = by_membership.agg(F.min("group").alias("group")).drop("who")
        members = (
            join_with_salting(
                bucketed_nodes, scratch.pin(unique_buckets), ["group"], "size", "node"
            )
            .join(sketches.select("node", col("signature").alias("content")), "node")
            .withColumn("bytes", col("size") * length("content"))
        )
        return connected_components(
            find_spanning_links(
                members, minhash.signature_test, scratch, _link_to_group_min
            )
        )


def _link_to_group_min(
    members: DataFrame, outsiders: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Link each member to the smallest node in its group, leaving no members to test."""
    min_nodes = scratch.pin(
        members.groupBy("group", "size").agg(F.min("node").alias("b"))
    )
    links = join_with_salting(
        members.selectExpr("group", "node AS a"), min_nodes, ["group"], "size", "a"
    )
    return links.select("a", "b"), outsiders.limit(0)


def _verify_candidate_components(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the components of verified links. Only texts in a candidate component are compared."""
    with Scratch(texts.sparkSession) as scratch:
        members = _join_texts(candidates, texts.toDF("node", "content"), scratch)
        link_large_groups = partial(_link_by_rare_shingles, minhash)
        return connected_components(
            find_spanning_links(members, minhash.exact_test, scratch, link_large_groups)
        )


def _join_texts(components: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Join each component's nodes to their texts, and add the group's row count and size in bytes."""
    candidate_texts = texts.join(
        broadcast_if_small(components.toDF("node", "group")), "node"
    )
    members = scratch.pin(candidate_texts.distinct())
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), F.sum(octet_length("content")).alias("bytes")
    )
    return join_with_salting(
        members, scratch.pin(group_sizes), ["group"], "size", "node"
    )


def _link_by_rare_shingles(
    minhash: MinHash, members: DataFrame, outsiders: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split groups by rare shingles where that leaves fewer rows to test, and verify links per subgroup."""
    shingles = apply_text_udf(minhash.shingle_hashes, "array<long>", "content").alias(
        "shingles"
    )
    shingle_sets = members.select(
        "group", "node", xxhash64("content").alias("text_hash"), shingles
    )
    links, remaining = find_rare_shingle_links(
        shingle_sets, minhash.threshold_percent, get_max_block_rows(members), scratch
    )
    row_deltas = outsiders.selectExpr("group", "1 AS saved").union(
        remaining.selectExpr("group", "-1")
    )
    reduced_groups = (
        row_deltas.groupBy("group")
        .agg(F.sum("saved").alias("saved"))
        .filter("saved > 0")
    )
    reduced_groups = broadcast_if_small(scratch.pin(reduced_groups))
    subgroups = connected_components(links.join(reduced_groups, "group", "semi"))
    subgroup_members = _join_texts(
        subgroups, members.select("node", "content"), scratch
    )
    untested = remaining.join(reduced_groups, "group", "semi").unionByName(
        outsiders.join(reduced_groups, "group", "anti")
    )
    return find_spanning_links(subgroup_members, minhash.exact_test, scratch), untested
