"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as node arrays. A row goes ``left`` if its ``feature`` is at most ``threshold``.

    Leaves point to themselves, so traversal is vectorised over all rows and trees for ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a boosted ensemble using Newton steps on the logistic loss.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing predictions, -1 for
    non-increasing and 0 for unconstrained. With no training rows, every prediction is 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(directions), params)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    roots = []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        roots.append(
            builder.grow(
                np.arange(len(labels)),
                grad_stats,
                margins,
                params.depth,
                -np.inf,
                np.inf,
            )
        )
    return Forest(
        *map(np.array, zip(*builder.nodes)), np.array(roots), params.depth, bias
    )


class _TreeBuilder:
    """Builds trees on binned features. ``grad_stats`` holds each row's residual, hessian and a count of 1."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, params: BoostingParams
    ):
        self.nodes: list[tuple] = []
        self._directions = directions
        self._options = params
        self._cuts = [_compute_bin_edges(column, params.bins) for column in features.T]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )

    def grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        margins: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Build a subtree with values clipped to ``[low, high]``, update ``margins`` and return its root."""
        node = len(self.nodes)
        value, gain = self._best_value(grad_stats[:, rows].sum(axis=1), low, high)
        step = self._options.learning_rate * value
        self.nodes.append((0, np.inf, node, node, step))
        split = self._best_split(rows, grad_stats, low, high, gain) if depth else None
        if split is None:
            margins[rows] += step
            return node
        feature, split_bin, midpoint = split
        # Under a monotonic constraint, both subtrees are bounded by the midpoint of the two child values.
        bounds = {
            0: [(low, high)] * 2,
            1: [(low, midpoint), (midpoint, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }
        left_bounds, right_bounds = bounds[self._directions[feature]]
        left_mask = self._bins[feature, rows] <= split_bin
        left = self.grow(rows[left_mask], grad_stats, margins, depth - 1, *left_bounds)
        right = self.grow(
            rows[~left_mask], grad_stats, margins, depth - 1, *right_bounds
        )
        self.nodes[node] = (feature, self._cuts[feature][split_bin], left, right, 0.0)
        return node

    def _best_split(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        low: float,
        high: float,
        parent_gain: float,
    ) -> tuple[int, int, float] | None:
        bins = self._bins[:, rows]
        n_bins = self._options.bins
        histograms = [
            [np.bincount(column, weights, n_bins) for column in bins]
            for weights in grad_stats[:, rows]
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = self._best_value(left, low, high)
        right_value, right_gain = self._best_value(right, low, high)
        has_min_rows = np.minimum(left[2], right[2]) >= max(
            self._options.min_leaf_rows, 1
        )
        is_monotonic = self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            has_min_rows & is_monotonic, left_gain + right_gain - parent_gain, 0
        )
        if gains.max() < 1e-6:
            return None
        feature = gains.max(axis=1).argmax()
        # Splits across empty bins have equal gain; pick the middle one to leave room on both sides.
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = tied_bins[len(tied_bins) // 2]
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )

    def _best_value(
        self, grad_sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        residual = grad_sums[0]
        hessian = grad_sums[1] + self._options.l2
        value = np.clip(residual / hessian, low, high)
        return value, residual * value - hessian * value**2 / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return at most ``n_bins - 1`` bin edges, at the midpoints of adjacent distinct quantiles."""
    if not len(values):
        return values
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, n_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2
