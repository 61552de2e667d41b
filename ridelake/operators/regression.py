"""Regression models fitted with aggregations, so training rows are never collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, rint

from ridelake.functions.values import null_to_zero
from ridelake.workspace import pin

# Eigenvalues below this fraction of the largest indicate collinearity and are dropped.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return a column with the predicted value for each row."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label_col: str
) -> LinearModel:
    """Fit ordinary least squares from covariances computed in a single pass.

    Features must be on comparable scales. Constant or collinear features get the minimum-norm solution.
    """
    columns = [*features, label_col]
    means, covariances = df.agg(
        array(*(avg(name) for name in columns)),
        array(*(covar_pop(first, second) for first in features for second in columns)),
    ).first()
    if means[-1] is None:
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    cov_matrix = np.reshape(covariances, (len(features), len(columns)))
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix[:, :-1])
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * max(
        eigenvalues.max(), _COLLINEARITY_TOLERANCE
    )
    weights = eigenvectors[:, is_nonzero] @ (
        eigenvectors[:, is_nonzero].T @ cov_matrix[:, -1] / eigenvalues[is_nonzero]
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]), dict(zip(features, weights.tolist()))
    )


@dataclass(frozen=True)
class EffectModel:
    """An additive model that adjusts ``score`` by one learned effect per set of grouping keys."""

    effects: list[DataFrame]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the effects to each row's ``score``. Groups not seen in training contribute zero."""
        for effects in self.effects:
            joined = df.join(effects, effects.columns[:-1], "left")
            df = joined.withColumn("score", col("score") + null_to_zero("effect")).drop(
                "effect"
            )
        return df


def fit_effects(
    training_df: DataFrame, stages: Sequence[tuple[Sequence[str], Column]]
) -> EffectModel:
    """Fit group effects in stages, each on the residuals of the previous stages.

    ``training_df`` must have a baseline ``score``. Each stage pairs grouping keys with an aggregate
    that estimates the group's effect. Effects are DataFrames, so the number of groups is unlimited.
    """
    model = EffectModel([])
    for keys, effect_expr in stages:
        effects = (
            model.apply(training_df).groupBy(*keys).agg(effect_expr.alias("effect"))
        )
        model = EffectModel([*model.effects, pin(effects)])
    return model


def deterministic_sum(value: Column) -> Column:
    """Sum in fixed point so that, unlike a sum of doubles, the result is independent of row order."""
    millionths = rint(value * 1e6).cast("long").cast("decimal(20, 0)")
    return F.sum(millionths).cast("double") / 1e6
