"""Deterministic k-means clustering for low-dimensional points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    expr,
    lit,
    struct,
    width_bucket,
)

_MAX_GRID_CELLS = 65_536
_NUM_RESTARTS = 20
_SUMMARY_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.002
_ROUNDING_DIGITS = 12


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    max_iterations: int = 1000,
) -> Column:
    """Return a column with each point's zero-based cluster label. Reads ``points`` several times.

    The initial centres come from the best of many restarts on a grid summary of bounded size, so
    they do not depend on partitioning. Iterations over the full dataset then refine them until
    almost no points change cluster. Raises ``RuntimeError`` if this does not converge within
    ``max_iterations``.
    """
    cell_means, weights = _build_grid_summary(points, features)
    if not len(cell_means):
        return lit(0)
    rng = np.random.default_rng(0)
    restarts = (
        _fit_weighted_kmeans(cell_means, weights, num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centres = min(restarts, key=lambda result: result[0])

    previous_label = lit(-1)
    for _ in range(max_iterations):
        centres = _reseed_empty_clusters(points, features, centres, num_clusters)
        label = _find_nearest_centre(features, centres)["group"]
        cluster_stats = (
            points.groupBy(label.alias("group"))
            .agg(
                _mean_vector(features).alias("mean"),
                count_if(label != previous_label).alias("moved"),
            )
            .collect()
        )
        if (
            sum(row.moved for row in cluster_stats)
            <= _CONVERGENCE_TOLERANCE * weights.sum()
        ):
            return previous_label
        previous_label = label if len(cluster_stats) == len(centres) else lit(-1)
        centres = np.array([row.mean for row in sorted(cluster_stats)]).round(
            _ROUNDING_DIGITS
        )
    raise RuntimeError(f"The groups have not settled after {max_iterations} passes")


def _mean_vector(features: Sequence[str]) -> Column:
    return array(*(avg(name) for name in features))


def _find_nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centre and its ``group`` label."""
    candidates = []
    for label, centre in enumerate(centres.tolist()):
        distance_sql = " + ".join(
            f"pow({name} - ({coord!r}D), 2)" for name, coord in zip(features, centre)
        )
        candidates.append(f"struct({distance_sql} AS distance, {label} AS `group`)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _build_grid_summary(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin points into a grid over their range and return the mean and count of each non-empty cell."""
    bounds = points.agg(*(array(F.min(name), F.max(name)) for name in features)).first()
    num_buckets = int(_MAX_GRID_CELLS ** (1 / len(features))) - 1
    bucket_cols = [
        coalesce(width_bucket(name, lit(low), lit(high), num_buckets), lit(0))
        for name, (low, high) in zip(features, bounds)
    ]
    summary = sorted(
        points.groupBy(array(*bucket_cols))
        .agg(_mean_vector(features), F.count("*"))
        .collect()
    )
    means = np.array([mean for _, mean, _ in summary]).round(_ROUNDING_DIGITS)
    return means, np.array([count for _, _, count in summary], dtype=float)


def _fit_weighted_kmeans(
    cell_means: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, cell_means.shape[1])), weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    for _ in range(_SUMMARY_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        cluster_masks = [labels == label for label in np.unique(labels)]
        new_centres = np.array(
            [np.average(cell_means[mask], 0, weights[mask]) for mask in cluster_masks]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return float(weights @ squared_distances(centres).min(axis=1)), np.unique(
        centres, axis=0
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Reseed each empty cluster with the point farthest from its nearest centre.

    Stops early if every point already coincides with a centre.
    """
    while len(centres) < num_clusters:
        farthest = F.max(
            struct(
                _find_nearest_centre(features, centres)["distance"], array(*features)
            )
        )
        distance, point = points.agg(farthest).first()[0]
        if distance <= len(features) * 10.0 ** (-2 * _ROUNDING_DIGITS):
            break
        centres = np.vstack([centres, point])
    return centres
