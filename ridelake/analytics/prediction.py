"""Delay models, trained on older passages and applied to the most recent days.

Both are additive models with effects for time of day, line, stop and trip. Effects with few samples
are shrunk towards zero. Sums use fixed-point arithmetic, so predictions are exactly reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from ridelake.functions.dates import HALF_HOUR_SECONDS, is_weekend
from ridelake.models.passages import (
    MAX_PLAUSIBLE_DELAY_SECONDS,
    PASSAGE_KEYS,
    is_plausible_delay,
)
from ridelake.operators.regression import fit_effects, deterministic_sum
from ridelake.workspace import pin


def final_delays(
    passages: DataFrame,
    test_days: int = 7,
    glitch_seconds: int = MAX_PLAUSIBLE_DELAY_SECONDS,
) -> DataFrame:
    """Predict the final delay from the first reported delay for each recent passage polled more than once.

    A first delay beyond ``glitch_seconds`` is treated as an outlier, and the baseline is 0 instead.
    Outliers stay in the training set; residuals are clipped, so they weigh no more than other large errors.
    """
    first_delay = col("first_delay")
    is_plausible = is_plausible_delay("first_delay", glitch_seconds)
    lead_seconds = expr("service_day + scheduled_arrival - unix_seconds(first_seen)")
    features = {
        "score": when(is_plausible, first_delay).otherwise(0).cast("double"),
        # Bins widen as the delay grows because long delays are rare.
        "delay_class": when(is_plausible, floor(4 * asinh(first_delay / 120))),
        "lead_class": floor(_clip(lead_seconds / 600, 12)),
    }
    training, test = (
        split.filter("polls >= 2").withColumns(features)
        for split in _split_train_test(passages, test_days)
    )

    def estimate_effect(max_residual: int, prior_weight: int) -> Column:
        # Clipping the residuals makes their mean behave like a median, which suits absolute error.
        residual = _clip(col("delay") - col("score"), max_residual)
        return deterministic_sum(residual) / (count("*") + prior_weight)

    model = fit_effects(
        training,
        [
            (["delay_class"], estimate_effect(400, 5)),
            (["weekend", "half_hour"], estimate_effect(90, 20)),
            (["line_id"], estimate_effect(90, 20)),
            (["pattern_id", "stop_id"], estimate_effect(90, 10)),
            (["delay_class", "lead_class"], estimate_effect(120, 10)),
        ],
    )
    return model.apply(test).selectExpr(
        *PASSAGE_KEYS, "first_delay", "delay", "score AS predicted_delay"
    )


def late_risk(
    passages: DataFrame, late_above: int = 120, test_days: int = 7
) -> DataFrame:
    """Predict the probability that each recent passage is late, using only schedule features."""
    labelled = passages.select(
        *PASSAGE_KEYS,
        "line_id",
        "service_date",
        (col("delay") > late_above).alias("is_late"),
    )
    training, test = _split_train_test(labelled, test_days)
    log_odds = expr("ln((count_if(is_late) + 1) / (count_if(NOT is_late) + 1))")
    intercept = lit(training.agg(log_odds).first()[0])
    probability = 1 / (1 + exp(-col("score")))

    def estimate_effect(prior_weight: float) -> Column:
        # One Newton step on the log-odds, with a ridge penalty.
        gradient = deterministic_sum(col("is_late").cast("int") - probability)
        return _clip(
            gradient
            / (deterministic_sum(probability * (1 - probability)) + prior_weight),
            2,
        )

    model = fit_effects(
        training.withColumn("score", intercept),
        [
            (["weekend", "half_hour"], estimate_effect(10)),
            (["line_id"], estimate_effect(20)),
            (["pattern_id", "stop_id"], estimate_effect(6)),
            (["trip_id"], estimate_effect(12)),
        ],
    )
    scored = model.apply(test.withColumn("score", intercept))
    return scored.select(
        *PASSAGE_KEYS, "is_late", probability.alias("late_probability")
    )


def _split_train_test(
    passages: DataFrame, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split passages into training and test sets, holding out the last ``test_days`` calendar days."""
    passages = pin(passages).withColumns(
        {
            "weekend": is_weekend(col("service_date")),
            "half_hour": floor(col("scheduled_arrival") / HALF_HOUR_SECONDS),
        }
    )
    day = unix_date("service_date")
    is_test = day + test_days > passages.agg(F.max(day)).first()[0]
    return passages.filter(~is_test), passages.filter(is_test)


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
