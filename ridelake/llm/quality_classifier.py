"""A quality classifier: a linear SVM over naive Bayes features (Wang and Manning, 2012)."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ridelake.llm.batches import apply_text_udf
from ridelake.llm.boosting import sigmoid
from ridelake.llm.documents import select_texts
from ridelake.llm.labels import get_majority_labels, sample_labelled_documents
from ridelake.llm.ngrams import hash_ngrams, sorted_unique, hash_words
from ridelake.operators.skew import broadcast_if_small
from ridelake.workspace import pin

# Hash width in bits for each feature family (words and word shapes).
_FAMILY_BITS = 18
N_FEATURES = 2 << _FAMILY_BITS

# Word shapes map ASCII upper case to "A", digits to "0", and lower case and all non-ASCII to "a".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 64),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEATED_WORD_HASH = hash_words([b"the word before"])[0]

# Log-odds per unit of margin. This spreads the scores for ranking; they are not calibrated probabilities.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` that scale the binary features, and the SVM weights and bias fitted on them."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score a text column from 0 to 1, where 0.5 or more means good quality. Null is treated as empty."""
        return apply_text_udf(self.score_text, "double", text)

    def score_text(self, text: str) -> float:
        """Score a single text. If it has no known n-grams, the score depends only on the bias."""
        indices = ngram_features(text)
        margin = self.weights[indices] @ _l2_normalise(self.ratios[indices]) + self.bias
        return float(sigmoid(_SCORE_SLOPE * margin))


def ngram_features(text: str) -> np.ndarray:
    """Return the hashed feature indices of a text's word and word-shape unigrams and bigrams.

    Shapes, such as ``Aaaa,``, generalise to words not seen in training. A word that repeats the
    previous word gets a dedicated shape.
    """
    text_bytes = text.encode()
    word_hashes = hash_words(text_bytes.lower().split())
    shape_hashes = hash_words(
        text_bytes.translate(_CHAR_SHAPE_TABLE, _CONTINUATION_BYTES).split()
    )
    shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_HASH
    hashes = np.concatenate(
        [
            word_hashes,
            hash_ngrams(word_hashes, 2),
            shape_hashes,
            hash_ngrams(shape_hashes, 2),
        ]
    )
    features = (hashes >> np.uint64(64 - _FAMILY_BITS)).astype(np.int32)
    features[len(features) // 2 :] += 1 << _FAMILY_BITS
    return sorted_unique(features)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_rows: int = 20_000,
    max_fit_indicators: int = 16_000_000,
    cost: float = 1.0,
    smoothing: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a binary classifier that predicts label 1 or 0 from the text alone.

    Per-class feature counts use every labelled row. The SVM is fitted on a sample of at most
    ``max_fit_rows`` documents, or fewer if that many of average length would contain more than
    ``max_fit_indicators`` n-grams. Null, tied and orphaned labels are ignored. With one class the
    model always predicts that class, and with no labels every score is 0.5.
    """
    texts = select_texts(docs, id_col, text_col)
    majority_labels = pin(get_majority_labels(labels, id_col, label_col))
    counts, n_docs = _count_features_by_class(
        texts.join(broadcast_if_small(majority_labels), "doc_id")
    )
    ratios = compute_log_count_ratios(counts, smoothing)
    row_budget = max_fit_indicators * n_docs // max(int(counts.sum()), 1)
    sample = sample_labelled_documents(
        texts, majority_labels, min(max_fit_rows, max(row_budget, 1))
    )
    train_table = sample.withColumn(
        "text", apply_text_udf(ngram_features, "array<int>", "text")
    ).toArrow()
    order = np.argsort(train_table["doc_id"].to_numpy())
    feature_indices = [features.values.to_numpy() for features in train_table["text"]]
    examples = [
        (feature_indices[row], _l2_normalise(ratios[feature_indices[row]]))
        for row in order
    ]
    weights, bias = dual_coordinate_descent(
        examples, train_table["label"].to_numpy()[order], N_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``predicted`` label for each row, without a shuffle.

    A null text is scored as empty, and a score of exactly 0.5 predicts 1. Rows are scored independently,
    including duplicate rows and null or duplicate ids. Empty input gives empty output. Texts are never
    truncated, and other columns are ignored regardless of their names.
    """
    scored_docs = select_texts(docs, id_col, text_col).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, unchanged."""
    return docs.filter(model.score(text_col) >= 0.5)


def compute_log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Adds a pseudocount of ``smoothing`` to the smaller class and a proportionally larger one to the other,
    so a feature seen in neither has a log ratio of 0. All ratios are 0 unless both classes have features.
    """
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1], np.float32)
    frequencies = counts / totals + smoothing / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the hinge loss.

    Each example is a sparse vector of (indices, values). Each step solves for one example's dual
    variable (Hsieh et al., 2008). The active set shrinks to the examples whose dual variable changed.
    The solver stops after a full pass in which no projected gradient exceeds ``tolerance``.
    """
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    all_rows = active_rows = list(range(len(examples)))
    while True:
        updated_rows, max_gradient = [], 0.0
        for row in rng.permutation(active_rows).tolist():
            indices, values = examples[row]
            gradient = signs[row] * (float(weights[indices] @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step = (dual - duals[row]) * signs[row]
                weights[indices] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated_rows.append(row)
        if max_gradient <= tolerance and active_rows is all_rows:
            return weights, bias
        active_rows = updated_rows if max_gradient > tolerance else all_rows


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)


def _count_features_by_class(labelled_docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return the per-class document frequency of each feature, and the total row count."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the row count.
        counts = np.zeros((2, N_FEATURES + 1), np.int32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                counts[label][ngram_features(text.as_py())] += 1
                counts[label, -1] += 1
        indices = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"feature": indices, "bad": counts[0, indices], "good": counts[1, indices]}
        )

    partial_counts = labelled_docs.select("label", "text").mapInArrow(
        count_features, "feature int, bad int, good int"
    )
    features, negative_counts, positive_counts = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    totals = np.zeros((2, N_FEATURES + 1), np.int64)
    totals[:, features.to_numpy()] = (
        negative_counts.to_numpy(),
        positive_counts.to_numpy(),
    )
    return totals[:, :-1], int(totals[:, -1].sum())
