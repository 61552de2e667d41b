"""Map documents onto a Hilbert curve so that similar documents get nearby keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HilbertCurve:
    """Hashes token counts into ``2**feature_bits`` features and randomly projects them onto a grid.

    The grid has ``dimensions`` axes of ``2**bits`` cells each.
    """

    dimensions: int = 6
    bits: int = 10
    feature_bits: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.dimensions, self.bits) < 1 or self.dimensions * self.bits > 63:
            raise ValueError("A key must have from 1 to 63 bits")

    def keys(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each document's Hilbert key from its token ids. Empty documents map to the grid centre."""
        n_features = 1 << self.feature_bits
        projection = np.random.default_rng(self.seed).standard_normal(
            (n_features, self.dimensions)
        )
        points = np.zeros((len(documents), self.dimensions))
        for point, token_ids in zip(points, documents):
            feature_ids = token_ids.astype(np.uint32) * np.uint32(
                0x9E3779B1
            ) >> np.uint32(32 - self.feature_bits)
            point += (
                np.sqrt(
                    np.bincount(feature_ids, minlength=n_features)
                    / max(len(token_ids), 1)
                )
                @ projection
            )
        # A unit vector projects to standard normal values, which this sigmoid makes roughly uniform.
        cells = (1 << self.bits) / (1 + np.exp(-1.7 * points))
        return compute_hilbert_keys(
            np.minimum(cells.astype(np.int64), (1 << self.bits) - 1), self.bits
        )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each key bit is the parity of the bits so far.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
