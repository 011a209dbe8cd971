"""Logistic regression for the probability that an instrument's next daily move is extreme."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions import series
from barmart.operators.metrics import with_valid_return
from barmart.runtime import materialize
from barmart.tables import BAR_KEY

# The default move size when there is no history, and the offset that avoids log(0) for a flat price.
_TYPICAL_MOVE = 0.015
_MIN_MOVE = 0.002
# Weights are rounded to this many decimals so that results do not depend on parallel summation order.
_WEIGHT_DECIMALS = 5


def build_examples(
    bars: DataFrame, threshold: float = defaults.EXTREME_MOVE
) -> DataFrame:
    """Build one example per valid return after the first short window, with `features` from earlier bars only."""
    spread = F.abs(series.log_ratio("high", "low"))
    moves = with_valid_return(bars).withColumns(
        {
            "move": F.abs("return"),
            "spread": F.when(spread <= defaults.MAX_PLAUSIBLE_MOVE, spread),
        }
    )

    def build_trailing_feature(column: str, start: int) -> Column:
        mean = F.avg(column).over(series.instrument_window().rowsBetween(start, -1))
        return F.ln(
            (F.coalesce(mean, F.lit(_TYPICAL_MOVE)) + _MIN_MOVE) / _TYPICAL_MOVE
        )

    features = F.array(
        build_trailing_feature("move", -5),
        build_trailing_feature("move", -defaults.SHORT_WINDOW),
        build_trailing_feature("move", Window.unboundedPreceding),
        build_trailing_feature("spread", -5),
    )
    examples = moves.select(
        *BAR_KEY,
        (F.col("move") > threshold).alias("is_extreme"),
        features.alias("features"),
        F.row_number().over(series.instrument_window()).alias("number"),
    )
    has_history = F.col("number") > defaults.SHORT_WINDOW
    return examples.filter(F.isnotnull("is_extreme") & has_history).drop("number")


def fit(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over `features`.

    Falls back to the Laplace-smoothed base rate if the training data does not contain both classes.
    """
    num_extreme, total = training.agg(F.count_if("is_extreme"), F.count("*")).first()
    if num_extreme in (0, total):
        return F.lit((num_extreme + 1) / (total + 2))
    labelled = training.select(
        F.col("is_extreme").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    model = LogisticRegression(regParam=1e-4, family="binomial").fit(labelled)
    intercept, *weights = (
        round(float(w), _WEIGHT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def train_and_predict(
    bars: DataFrame, cutoff: date, threshold: float = defaults.EXTREME_MOVE
) -> DataFrame:
    """Train on the examples before `cutoff` and predict a probability for each example on or after it."""
    examples = materialize(build_examples(bars, threshold))
    is_training = F.col("trade_date") < cutoff
    probability = fit(examples.filter(is_training))
    return examples.filter(~is_training).select(
        *BAR_KEY, "is_extreme", probability.alias("probability")
    )
