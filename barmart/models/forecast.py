"""Linear regression that forecasts volatility from short- and long-window trailing volatility."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.defaults import LONG_WINDOW, SHORT_WINDOW
from barmart.functions import series
from barmart.operators.frames import RollingStddev, with_rolling_stats
from barmart.operators.metrics import filter_valid_returns
from barmart.runtime import materialize
from barmart.tables import BAR_KEY

# Covariance eigenvalues below these absolute and relative tolerances are treated as rounding error.
_MIN_VARIANCE = 1e-26
_MIN_VARIANCE_RATIO = 1e-13


@dataclass(frozen=True)
class VolatilityModel:
    intercept: float
    short_weight: float
    long_weight: float

    def forecast(self) -> Column:
        return (
            self.intercept
            + self.short_weight * F.col("short")
            + self.long_weight * F.col("long")
        )


def build_examples(bars: DataFrame) -> DataFrame:
    """Build one example per valid return that has a full long window of history.

    `actual` is the volatility of the next short window and `known_on` is that window's last day. Both are
    null if the history ends before the window is complete.
    """
    numbered = filter_valid_returns(bars).withColumn(
        "number", F.row_number().over(series.instrument_window())
    )
    features = {
        "short": RollingStddev("return", SHORT_WINDOW),
        "long": RollingStddev("return", LONG_WINDOW),
    }
    trailing = with_rolling_stats(numbered, features).select(
        *BAR_KEY, "number", *features
    )
    label_columns = {
        "actual": series.lead_bars("short", SHORT_WINDOW),
        "known_on": series.lead_bars("trade_date", SHORT_WINDOW),
    }
    return (
        trailing.withColumns(label_columns)
        .filter(F.col("number") >= LONG_WINDOW)
        .drop("number")
    )


def fit(training: DataFrame) -> VolatilityModel | None:
    """Fit ordinary least squares from centred moments in one pass. Return None if there is no unique solution."""
    features = ("short", "long")
    moments = training.agg(
        F.count("*"),
        F.avg("actual"),
        F.array(*(F.avg(name) for name in features)),
        F.array(*(F.array(*(F.covar_pop(x, y) for y in features)) for x in features)),
        F.array(*(F.covar_pop(name, "actual") for name in features)),
    )
    count, label_mean, feature_means, covariance, label_covariance = moments.first()
    if count <= len(features):
        return None
    min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(covariance)
    if min_eigenvalue <= max(_MIN_VARIANCE, _MIN_VARIANCE_RATIO * max_eigenvalue):
        return None
    weights = np.linalg.solve(covariance, label_covariance)
    return VolatilityModel(
        float(label_mean - weights @ feature_means), *weights.tolist()
    )


def train_and_forecast(bars: DataFrame, cutoff: date) -> DataFrame:
    """Train on examples whose label was known before `cutoff`, and forecast every example on or after it."""
    is_training = F.col("known_on") < cutoff
    is_test = F.col("trade_date") >= cutoff
    examples = materialize(build_examples(bars).filter(is_training | is_test))
    model = fit(examples.filter(is_training))
    forecast = model.forecast() if model else F.lit(None).cast("double")
    return examples.filter(is_test).select(
        *BAR_KEY, "actual", forecast.alias("forecast")
    )
