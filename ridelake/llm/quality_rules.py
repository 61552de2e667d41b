"""Document quality scoring from text statistics: two heuristic rules plus boosted trees trained on labels."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr

from ridelake.llm.batches import apply_text_udf
from ridelake.llm.boosting import BoostingParams, Forest, fit_forest
from ridelake.llm.documents import select_texts
from ridelake.llm.labels import get_majority_labels, sample_labelled_documents
from ridelake.llm.ngrams import hash_ngrams, sorted_unique, hash_words

STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
    "n_distinct_words long, n_stutters long, n_capitals long, n_digits long, n_punctuation long"
)

# Feature expressions and their monotonic constraints: -1 if the score must be non-increasing in the
# feature, 1 if it must be non-decreasing, and 0 if it is unconstrained.
FEATURES = {
    "n_words": 0,
    "word_chars / greatest(n_words, 1)": 0,
    "n_words / greatest(n_lines, 1)": 0,
    "n_digits / greatest(word_chars, 1)": 0,
    "n_distinct_words / greatest(n_words, 1)": 1,
    "n_symbols / greatest(n_words, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_repeat_words / greatest(n_words, 1)": -1,
    "n_stutters / greatest(n_words, 1)": -1,
    "n_capitals / greatest(word_chars, 1)": -1,
    "n_punctuation / greatest(word_chars, 1)": -1,
}

_WINDOW_WORDS = 8
_CHAR_CLASSES = (
    string.whitespace,
    "#*$%&|<>",
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_BYTE_CLASSES = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], np.int64
)


def text_statistics(text: str) -> tuple[int, ...]:
    """Compute the ``STATISTICS_SCHEMA`` values for a text, splitting words on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts words covered by a repeated 8-gram. ``n_stutters`` counts words equal to the previous word.
    """
    data = text.encode()
    words = data.split()
    hashes = hash_words(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    spaces, symbols, capitals, digits, punctuation = (
        _BYTE_CLASSES @ byte_counts
    ).tolist()
    return (
        len(words),
        len(text) - spaces,
        symbols,
        len(lines) - len(set(lines)),
        _count_repeat_words(words, hashes),
        len(lines),
        len(sorted_unique(hashes)),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        capitals,
        digits,
        punctuation,
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_rows: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train the boosted trees on at most ``max_fit_rows`` labelled documents, where label 1 means good.

    Only the sample's features are collected to the driver. Null labels, ties and labels with no
    matching document are ignored. With no labels, the model scores every document 0.5.
    """
    texts = select_texts(docs, id_col, text_col)
    sample = sample_labelled_documents(
        texts, get_majority_labels(labels, id_col, label_col), max_fit_rows
    )
    training_df = _compute_text_statistics(sample).select(
        "doc_id", "label", _build_feature_array().alias("features")
    )
    training_table = training_df.toArrow().sort_by("doc_id")
    features = _to_feature_matrix(training_table["features"].combine_chunks())
    return fit_forest(
        features, training_table["label"].to_numpy(), list(FEATURES.values()), boosting
    )


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS_SCHEMA`` columns, ``base_failed``, ``score`` and ``kept`` per row.

    A document fails the base rules if it has fewer than ``min_words`` words or repeated 8-grams cover more
    than ``max_repeat_percent`` of its words. It is kept if it passes both and scores at least ``min_score``.

    Null text is treated as empty: its counts are 0 and it fails. Rows are scored independently, including
    null ids, duplicate ids and duplicate rows. Empty input gives empty output. No shuffle is needed.
    Texts are never truncated, and other columns are ignored regardless of their names.
    """

    def predict_scores(features: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_to_feature_matrix(features)))

    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    return (
        _compute_text_statistics(select_texts(docs, id_col, text_col))
        .withColumns(
            {
                "base_failed": base_failed,
                "score": arrow_udf(predict_scores, "double")(_build_feature_array()),
            }
        )
        .withColumn("kept", ~col("base_failed") & (col("score") >= min_score))
    )


def _compute_text_statistics(texts: DataFrame) -> DataFrame:
    stats_df = texts.withColumn(
        "counts", apply_text_udf(text_statistics, STATISTICS_SCHEMA, "text")
    )
    return stats_df.select(*texts.drop("text").columns, "counts.*")


def _build_feature_array() -> Column:
    return array(*(expr(expression).cast("double") for expression in FEATURES))


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), len(FEATURES))


def _count_repeat_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Count words covered by repeated n-grams, verifying hash matches by text to rule out collisions."""
    ngram_hashes = hash_ngrams(hashes, _WINDOW_WORDS)
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, ngram_hashes), mode="clip")
        == ngram_hashes
    )
    candidate_ngrams = [
        b" ".join(words[start : start + _WINDOW_WORDS]) for start in starts.tolist()
    ]
    ngram_counts = Counter(candidate_ngrams)
    confirmed_starts = starts[[ngram_counts[ngram] > 1 for ngram in candidate_ngrams]]
    return int(
        np.minimum(np.diff(confirmed_starts, append=len(words)), _WINDOW_WORDS).sum()
    )
