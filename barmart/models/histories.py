"""Iterative per-instrument estimators. Spark distributes the instruments and NumPy runs the iterations.

A history has at most one return per day, a few kilobytes a year, so it always fits in a task. Iterating
within the task needs a single shuffle instead of one per iteration.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmart.operators.metrics import filter_valid_returns, with_returns

_CLIP_TOLERANCE = 1e-9

# GARCH weights are in thousandths: the upper bound on alpha + beta, and the coarse and fine grid step sizes.
_MAX_PERSISTENCE = 999
_COARSE_STEP = 20
_FINE_STEP = 2


def compute_sigma_clipped_stats(bars: DataFrame, num_stddevs: float = 3.5) -> DataFrame:
    """Compute each instrument's mean return and volatility, sigma-clipped at `num_stddevs` standard deviations.

    Outliers are removed iteratively until none remain; `rounds` counts the iterations that removed any.
    """

    def sigma_clip(returns: np.ndarray) -> tuple:
        inliers, rounds = returns, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean())
            > num_stddevs * inliers.std() + _CLIP_TOLERANCE
        ).any():
            inliers, rounds = inliers[~is_outlier], rounds + 1
        return (
            len(inliers),
            len(returns) - len(inliers),
            rounds,
            inliers.mean(),
            inliers.std(),
        )

    if num_stddevs < 1:
        raise ValueError("Fewer than one deviation could remove every return")
    histories = _collect_returns(with_returns(bars).where(F.isnotnull("return")))
    return _apply_estimator(
        histories,
        sigma_clip,
        "kept bigint, removed bigint, rounds int, mean_return double, volatility double",
    )


def fit_garch_models(bars: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit a GARCH(1,1) model per instrument and forecast the next bar's volatility (Bollerslev, 1986).

    The long-run variance is fixed at the mean squared return. The likelihood can have several local maxima,
    so a coarse grid search covers the full parameter range before the best result is refined.
    """
    histories = _collect_returns(filter_valid_returns(bars)).where(
        (F.size("returns") >= min_returns) & F.exists("returns", lambda x: x != 0)
    )
    schema_ddl = "return_days bigint, alpha double, beta double, loss double, next_volatility double"
    return _apply_estimator(histories, _fit_garch, schema_ddl)


def _collect_returns(returns: DataFrame) -> DataFrame:
    sorted_returns = F.sort_array(F.collect_list(F.struct("trade_date", "return")))
    return returns.groupBy("instrument_id").agg(
        sorted_returns["return"].alias("returns")
    )


def _apply_estimator(
    histories: DataFrame, estimator: Callable[[np.ndarray], tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)

    def estimate_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(estimator, batch), columns=schema.names)

    estimate = F.pandas_udf(estimate_batch, schema)("returns").alias("estimate")
    return histories.select("instrument_id", estimate).select(
        "instrument_id", "estimate.*"
    )


def _fit_garch(returns: np.ndarray) -> tuple:
    long_run_var = np.mean(returns**2)
    shocks = returns**2 / long_run_var
    coarse_grid = np.arange(0, _MAX_PERSISTENCE, _COARSE_STEP)
    _, alpha, beta, _ = _grid_search_weights(shocks, coarse_grid, coarse_grid)
    loss, alpha, beta, next_variance = _grid_search_weights(
        shocks, _fine_grid_around(alpha), _fine_grid_around(beta)
    )
    return (
        len(returns),
        alpha / 1000,
        beta / 1000,
        loss + np.log(long_run_var),
        np.sqrt(long_run_var * next_variance),
    )


def _fine_grid_around(weight: int) -> np.ndarray:
    return np.arange(
        max(0, weight - _COARSE_STEP),
        min(_MAX_PERSISTENCE, weight + _COARSE_STEP),
        _FINE_STEP,
    )


def _grid_search_weights(
    shocks: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple:
    """Return `(loss, alpha, beta, next variance)` at the lowest-loss grid point, in units of long-run variance.

    The variance is `1 + alpha * decayed_shocks`, where the decayed sum of past excess shocks depends only on
    beta. The recursion over time therefore runs once for all betas and is reused for every alpha.
    """
    decays = betas / 1000
    decayed_shocks = np.zeros((len(shocks) + 1, len(betas)))
    for day, excess in enumerate(shocks - 1):
        decayed_shocks[day + 1] = decays * decayed_shocks[day] + excess

    def search_betas(alpha: int) -> tuple:
        num_valid_betas = np.count_nonzero(alpha + betas <= _MAX_PERSISTENCE)
        variance = 1 + alpha / 1000 * decayed_shocks[:, :num_valid_betas]
        losses = (shocks[:, None] / variance[:-1] + np.log(variance[:-1])).mean(axis=0)
        best_index = losses.argmin()
        return losses[best_index], alpha, betas[best_index], variance[-1, best_index]

    return min(
        search_betas(alpha) for alpha in alphas if alpha + betas[0] <= _MAX_PERSISTENCE
    )
