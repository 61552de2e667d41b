"""Tests for the naive Bayes SVM quality classifier, its solver and label preparation."""

import zlib

import numpy as np
import pytest

from ridelake.llm import jobs
from ridelake.llm.labels import get_majority_labels, sample_labelled_documents
from ridelake.llm.quality_classifier import (
    N_FEATURES,
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    compute_log_count_ratios,
    ngram_features,
    score_quality,
)
from tests.llm.support import EDGE_CASE_ROWS, frame, generate_text, sample_rows
from tests.support import assert_rows_equal, collect_rows, get_sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


def test_log_count_ratios_match_known_values():
    ratios = compute_log_count_ratios(
        np.array([[3, 1, 0, 0], [0, 2, 6, 0]]), smoothing=1
    )
    assert ratios == pytest.approx(np.log([1 / 4, 1, 4, 1]))


def test_solver_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(4)
    features = rng.standard_normal((120, 3))
    labels = (features @ [2, -1, 0] + rng.standard_normal(120) > 0.5).astype(int)

    def objective(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ weights[:3] + weights[3])
        return weights @ weights / 2 + 0.7 * np.maximum(1 - margins, 0).sum()

    fitted_weights = np.append(
        *dual_coordinate_descent(
            [(np.arange(3), sample) for sample in features], labels, 3, 0.7, 1e-7
        )
    )
    assert all(
        objective(fitted_weights) <= objective(fitted_weights + step)
        for step in rng.normal(0, 0.01, (2000, 4))
    )


def test_feature_counts_use_all_labels_when_training_set_is_sampled(spark):
    # Low-quality documents are synthetic, created by deliberately corrupting generated text.
    rows = [
        (
            seed,
            (
                generate_text(seed)
                if seed % 3
                else generate_text(seed).replace(" ", "$$ ")
            ),
        )
        for seed in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 3 > 0)) for seed in range(200)], LABEL_SCHEMA
    )
    docs_df = frame(spark, rows)
    model = fit_quality_model(docs_df, labels_df, max_fit_rows=40)
    counts = np.zeros((2, N_FEATURES))
    for seed, text in rows[:200]:
        counts[int(seed % 3 > 0), ngram_features(text)] += 1
    assert np.array_equal(model.ratios, compute_log_count_ratios(counts, 1.0))
    assert np.array_equal(
        model.weights,
        fit_quality_model(docs_df.repartition(5), labels_df, max_fit_rows=40).weights,
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[0] % 3]
    )


def test_ignores_tied_or_invalid_labels_and_limits_sample_size(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (6, 1),
        (99, 1),
    ]
    labels_df = get_majority_labels(
        spark.createDataFrame(votes, LABEL_SCHEMA), "doc_id", "quality"
    )
    assert_rows_equal(labels_df, [(1, 1), (5, 0), (6, 1), (99, 1)])
    docs_df = frame(spark, EDGE_CASE_ROWS).select("doc_id", "text")
    assert [
        sample_labelled_documents(docs_df, labels_df, max_rows).count()
        for max_rows in (2, 10)
    ] == [2, 3]


@pytest.mark.parametrize(
    ("votes", "predicted"), [([], 1), ([(1, 1), (5, 1)], 1), ([(5, 0), (6, 0)], 0)]
)
def test_scores_edge_case_rows_with_single_class_or_no_labels(spark, votes, predicted):
    docs_df = frame(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, spark.createDataFrame(votes, LABEL_SCHEMA))
    )
    assert_rows_equal(
        scored_df.filter("score BETWEEN 0 AND 1").drop("score"),
        [(doc_id, predicted) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_empty_input(spark):
    model = fit_quality_model(
        frame(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert collect_rows(score_quality(frame(spark, []), model)) == []


def test_sample_held_out_accuracy(spark):
    data_dir = get_sample_dir("sf0.01")
    labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scored_rows = collect_rows(jobs.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _, _ in scored_rows
    )
    test_predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    }
    assert test_predictions.keys().isdisjoint(
        row[0] for row in collect_rows(jobs.training_labels(spark, data_dir))
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    test_predictions[doc_id] == label
                    for doc_id in test_predictions
                    if labels[doc_id] == label
                ]
            )
            > 0.9
        )
