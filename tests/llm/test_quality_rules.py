"""Tests for document statistics and the gradient-boosted trees that score quality from them."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridelake.llm import jobs
from ridelake.llm.boosting import BoostingParams, fit_forest
from ridelake.llm.labels import is_held_out
from ridelake.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_rules,
    text_statistics,
)
from ridelake.llm.sql import BASE_STATISTICS_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_arrow_table,
    assert_matches_corpus_sql,
    frame,
    write_corpus,
)
from tests.support import collect_rows, get_sample_dir


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels that trend up with feature 0 and down with feature 1, non-monotonically."""
    features = np.random.default_rng(1).random((3000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(15 * features[:, 0])
        - features[:, 1]
        + np.abs(features[:, 2] - 0.5)
    )
    return features, (signal + 0.2 * np.sin(20 * features[:, 1]) > 0.2).astype(int)


def test_text_statistics_match_known_values():
    assert text_statistics("é # b\n \n \né # b\né # b\r\n<x>")[:5] == (10, 12, 5, 1, 0)
    assert text_statistics("a " * 8)[4] == 0
    assert text_statistics("a " * 9)[4] == 9
    assert text_statistics("1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 y")[4] == 16


def test_unconstrained_forest_generalises_to_held_out_rows(wavy):
    features, labels = wavy
    forest = fit_forest(features[:2500], labels[:2500], [0, 0, 0])
    assert (
        (forest.probabilities(features[2500:]) > 0.5) == labels[2500:]
    ).mean() > 0.93


@pytest.mark.parametrize(
    ("directions", "monotonic"), [([1, -1, 0], True), ([0, 0, 0], False)]
)
def test_monotonic_constraints_hold_on_non_monotonic_data(wavy, directions, monotonic):
    forest = fit_forest(*wavy, directions)
    test_features = np.random.default_rng(2).uniform(-0.2, 1.2, (5000, 3))
    for step in ([0.05, 0, 0], [0, -0.05, 0]):
        deltas = forest.probabilities(test_features + step) - forest.probabilities(
            test_features
        )
        assert (deltas.min() >= -1e-12) == monotonic


def test_vectorised_scoring_matches_tree_traversal(wavy):
    forest = fit_forest(*wavy, [1, 0, 0], BoostingParams(trees=10))
    for sample, probability in zip(wavy[0][:100], forest.probabilities(wavy[0][:100])):
        margin = forest.bias
        for node in forest.roots:
            while forest.left[node] != node:
                node = (
                    forest.left
                    if sample[forest.feature[node]] <= forest.threshold[node]
                    else forest.right
                )[node]
            margin += forest.value[node]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_falls_back_to_base_rules_without_labels(spark, tmp_path):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "#\n", "\n"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts, 100)]
    docs_df = frame(spark, rows)
    result_df = apply_quality_rules(
        docs_df,
        fit_quality_rules(
            docs_df, spark.createDataFrame([], "doc_id long, quality int")
        ),
    )
    assert_matches_corpus_sql(
        result_df,
        BASE_STATISTICS_SQL,
        write_corpus(tmp_path, documents=to_arrow_table(rows)),
    )
    assert set(collect_rows(result_df.select("base_failed", "kept", "score"))) == {
        (True, False, 0.5),
        (False, True, 0.5),
    }


def test_empty_input(spark):
    forest = fit_quality_rules(
        frame(spark, []), spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    )
    assert collect_rows(apply_quality_rules(frame(spark, []), forest)) == []


def test_sample_statistics_and_held_out_accuracy(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = jobs.quality_verdicts(spark, data_dir)
    assert_matches_corpus_sql(result_df, BASE_STATISTICS_SQL, data_dir)
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels").filter(
        is_held_out(col("doc_id"))
    )
    labelled_rows = collect_rows(
        result_df.filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .select("quality", "kept")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in labelled_rows
                    if quality == label
                ]
            )
            > 0.9
        )
