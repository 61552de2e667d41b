"""64-bit hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram in order, or an empty array if there are fewer than ``n`` words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:count]
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes ^ (ngram_hashes >> np.uint64(29))
        ) * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
    return ngram_hashes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
