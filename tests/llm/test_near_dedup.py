"""Tests comparing near-duplicate detection with a brute-force pairwise reference."""

import itertools
import random

import numpy as np
import pytest

from ridelake.llm import jobs
from ridelake.llm.components import connected_components
from ridelake.llm.group_links import find_spanning_links
from ridelake.llm.near_dedup import MinHash, drop_near_duplicates, find_near_duplicates
from ridelake.llm.rare_shingles import find_rare_shingle_links
from ridelake.llm.sql import NEAR_DUPLICATES_SQL
from ridelake.workspace import Scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    find_connected_components,
    frame,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    executed_plans,
    collect_rows,
    get_sample_dir,
)


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def borderline_corpus() -> list[tuple]:
    """Build a corpus that exercises the similarity threshold.

    It contains a large cluster near the threshold, a long chain of successive edits,
    documents that share a passage, and pairs at and below the threshold.
    """
    rng = random.Random(8)
    texts = [edited(generate_text(1, 100), rng.randrange(10), rng) for _ in range(150)]
    texts += itertools.accumulate(
        range(30), lambda text, _: edited(text, 2, rng), initial=generate_text(2, 100)
    )
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, 20)}" for seed in range(10, 70)
    ]
    texts += [
        "a b c d e",
        "A b c d e f",
        "g h i j",
        "g h i j k",
        "one",
        "ONE",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_five_word_shingles_match_brute_force(spark):
    rows = borderline_corpus()
    assert_rows_equal(
        find_near_duplicates(frame(spark, rows)).drop("text_hash"),
        brute_force_clusters(rows, 5),
    )


@pytest.mark.usefixtures("tight_limits")
def test_splitting_groups_into_blocks_preserves_clusters(spark):
    rows = borderline_corpus()
    assert_rows_equal(
        find_near_duplicates(frame(spark, rows), MinHash(shingle_words=2)).drop(
            "text_hash"
        ),
        brute_force_clusters(rows, 2),
    )


def test_large_cluster_avoids_quadratic_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(contents):
        def find_matches(row_idx, candidates):
            comparison_count.add(len(candidates))
            return candidates[
                np.abs(np.array(contents)[candidates] - contents[row_idx]) <= 1
            ]

        return find_matches

    # Nodes 0 and 1 match only each other; all remaining nodes match one another.
    members_df = spark.range(20_000).selectExpr(
        "1L AS group",
        "20000L AS size",
        "20000L AS bytes",
        "id AS node",
        "if(id < 2, 50, id % 2) AS content",
    )
    with Scratch(spark) as scratch:
        sizes_df = (
            connected_components(find_spanning_links(members_df, make_matcher, scratch))
            .groupBy("component")
            .count()
        )
    assert_rows_equal(sizes_df, [(0, 2), (2, 19_998)])
    assert comparison_count.value < 5 * 20_000


def templated_pages() -> list[tuple]:
    """Build pages that share a template, with a Jaccard similarity of 0.6 to 0.75.

    The template alone is a near duplicate of the five short pages.
    """
    rows = [
        (seed, f"{generate_text(0, 170)} {generate_text(seed, 28 if seed < 6 else 50)}")
        for seed in range(1, 300)
    ]
    return [*rows, (300, generate_text(0, 170)), (301, f"{rows[-1][1]} again")]


def test_rare_shingles_distinguish_templated_pages(spark):
    rows = [
        (1, doc_id, 0, MinHash().shingle_hashes(text).tolist())
        for doc_id, text in templated_pages()
    ]
    shingles_df = spark.createDataFrame(
        rows, "group long, node long, text_hash long, shingles array<long>"
    )
    with Scratch(spark) as scratch:
        edges_df, unresolved_df = find_rare_shingle_links(shingles_df, 80, 50, scratch)
        assert_rows_equal(edges_df.filter("a != b").distinct(), [(1, 301, 299)])
        assert_rows_equal(unresolved_df, [(1, 300)])


@pytest.mark.usefixtures("tight_limits")
def test_regrouping_skewed_template_bucket_preserves_clusters(spark):
    rows = templated_pages()
    with executed_plans(spark) as plans:
        assert_rows_equal(
            find_near_duplicates(frame(spark, rows)).drop("text_hash"),
            brute_force_clusters(rows, 5),
        )
    assert any("owners" in plan for plan in plans)


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, estimates = MinHash(shingle_words=1), []
    for seed in range(200):
        words = [f"{seed}-{idx}" for idx in range(100)]
        signature_a, signature_b = (
            np.frombuffer(minhash.sketch(" ".join(part))[2], np.uint8)
            for part in (words[:90], words[10:])
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.8 * 0.2 / 240) ** 0.5


def test_star_contraction_finds_connected_components(spark):
    rng = random.Random(6)
    path = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge} - {400}, edges[:-1]
    )
    assert_rows_equal(
        connected_components(
            spark.createDataFrame([*edges, (None, 5)], "a long, b long")
        ),
        expected.items(),
    )


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (70, generate_text(60) + " more"),
        (None, generate_text(5).upper()),
        (71, "WORD"),
    ]
    docs_df = frame(spark, [*EDGE_CASE_ROWS, *duplicate_rows])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS))


def test_texts_exceeding_block_size_are_compared_in_full(spark):
    shared_prefix = generate_text(1, 200_000)
    rows = [
        (1, f"{shared_prefix} {generate_text(2, 150_000)}"),
        (2, f"{shared_prefix} {generate_text(2, 149_000)}"),
        (3, f"{shared_prefix} {generate_text(3, 150_000)}"),
    ]
    assert_rows_equal(
        find_near_duplicates(frame(spark, rows)).select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3)],
    )


def test_empty_input(spark):
    assert collect_rows(find_near_duplicates(frame(spark, []))) == []


def test_sample_matches_sql(spark):
    assert_matches_corpus_sql(
        jobs.near_copies(spark, get_sample_dir("sf0.01")),
        NEAR_DUPLICATES_SQL,
        get_sample_dir("sf0.01"),
    )
