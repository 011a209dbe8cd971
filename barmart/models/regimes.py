"""Detection of calm and turbulent market regimes with a two-state hidden Markov model (Hamilton, 1989).

Spark aggregates the bars to one row per day. The model is sequential in time, so it is fitted to those rows
in a single task; the row count depends only on the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.operators.metrics import with_valid_return

_REGIME_SCHEMA = (
    "trade_date date, instruments bigint, market_return double, turbulence double, "
    "turbulent_probability double, regime string, phase int"
)
# A day with this many instruments has weight 0.5; the weight approaches 1 as the count grows.
_HALF_WEIGHT_INSTRUMENTS = 10
# Transition pseudocounts, giving a prior expected regime duration of about a month.
_PRIOR_STAYS, _PRIOR_SWITCHES = 190.0, 10.0
# Turbulence noise is proportional to its level, so it is modelled on a log scale; this offset avoids log(0).
_MIN_TURBULENCE = 0.1
# Likelihood floor for both states, so that a single outlier day does not trigger a regime switch.
_OUTLIER_LIKELIHOOD = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


def compute_daily_turbulence(bars: DataFrame) -> DataFrame:
    """Compute each trading day's mean valid return and its `turbulence`, which is 1 on an average day.

    Each absolute return is normalised by its instrument's mean absolute return, so a newly listed volatile
    instrument does not make the market look turbulent.
    """
    abs_return = F.abs("return")
    relative_move = F.try_divide(
        abs_return, F.avg(abs_return).over(Window.partitionBy("instrument_id"))
    )
    return (
        with_valid_return(bars)
        .withColumn("relative", relative_move)
        .groupBy("trade_date")
        .agg(
            F.count("relative").alias("instruments"),
            F.avg("return").alias("market_return"),
            F.avg("relative").alias("turbulence"),
        )
    )


def label_regimes(days: DataFrame) -> DataFrame:
    """Add `turbulent_probability`, `regime` and `phase`, which numbers the consecutive runs of a regime.

    Labels use the full history, including later days. A day without returns is inferred from adjacent days.
    """
    return days.groupBy().applyInPandas(_assign_regimes, _REGIME_SCHEMA)


def _assign_regimes(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("trade_date")
    weights = (
        days["instruments"] / (days["instruments"] + _HALF_WEIGHT_INSTRUMENTS)
    ).to_numpy()
    probability = _fit_hmm(
        np.log(days["turbulence"].fillna(1.0).to_numpy() + _MIN_TURBULENCE), weights
    )
    is_turbulent = probability > 0.5
    return days.assign(
        turbulent_probability=probability,
        regime=np.where(is_turbulent, "turbulent", "calm"),
        phase=np.cumsum(np.diff(is_turbulent, prepend=~is_turbulent[0])).astype(
            "int32"
        ),
    )


def _fit_hmm(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a shared-variance HMM by expectation maximisation and return each day's high-state probability."""
    observed = levels[weights > 0]
    if len(observed) < 2 or np.ptp(observed) < _TOLERANCE:
        return np.zeros(len(levels))
    p_high = np.where(levels > observed.mean(), 0.9, 0.1)
    posteriors = np.column_stack([1 - p_high, p_high])
    transition_counts = np.zeros((2, 2))
    for _ in range(_MAX_ITERATIONS):
        weighted_posteriors = posteriors * weights[:, None]
        means = levels @ weighted_posteriors / weighted_posteriors.sum(axis=0)
        errors = weights[:, None] * (levels[:, None] - means) ** 2
        variance = max((posteriors * errors).sum() / len(observed), _TOLERANCE**2)
        counts = transition_counts + np.where(np.eye(2), _PRIOR_STAYS, _PRIOR_SWITCHES)
        likelihoods = (
            np.exp((errors.min(axis=1, keepdims=True) - errors) / (2 * variance))
            + _OUTLIER_LIKELIHOOD
        )
        prev_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            likelihoods, counts / counts.sum(axis=1, keepdims=True)
        )
        if np.abs(posteriors - prev_posteriors).mean() < _TOLERANCE:
            break
    return posteriors[:, means.argmax()]


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's state probabilities given all observations, and the expected transition counts."""
    forward = _forward_filter(likelihoods, transitions)
    backward = _forward_filter(likelihoods[::-1], transitions.T)[::-1]
    joint_probs = forward[:-1, :, None] * transitions * backward[1:, None, :]
    joint_probs /= joint_probs.sum(axis=(1, 2), keepdims=True)
    posteriors = np.vstack([joint_probs.sum(axis=2), forward[-1]])
    return posteriors / posteriors.sum(axis=1, keepdims=True), joint_probs.sum(axis=0)


def _forward_filter(likelihoods: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each day's state probabilities given the observations up to and including that day."""
    (stay_low, low_to_high), (high_to_low, stay_high) = transitions.tolist()
    p_low = p_high = 0.5
    filtered_probs = []
    for likelihood_low, likelihood_high in likelihoods.tolist():
        p_high = (
            p_high
            * likelihood_high
            / (p_low * likelihood_low + p_high * likelihood_high)
        )
        filtered_probs.append((1 - p_high, p_high))
        p_low = (1 - p_high) * stay_low + p_high * high_to_low
        p_high = (1 - p_high) * low_to_high + p_high * stay_high
    return np.array(filtered_probs)
