"""Per-instrument anomaly scores for bars, based on return, range and volume."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions import series
from barmart.operators.ordering import with_global_row_number
from barmart.runtime import materialize, materialize_as_table
from barmart.tables import BAR_KEY

FEATURES = ("return", "range", "volume")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Weight of the market-wide prior, as an equivalent number of an instrument's own bars.
_PRIOR_BARS = 20
_MIN_SCALE = 1e-4
# Only bars with every absolute z-score below this limit are used to estimate the feature covariance.
_MAX_INLIER_Z_SCORE = 4
# A close that differs from the recent median by more than this fraction is an outlier.
_PRICE_OUTLIER_THRESHOLD = 0.3
_RIDGE = 0.01
_SCORE_DECIMALS = 6


def score_anomalies(bars: DataFrame) -> DataFrame:
    """Return each bar's z-scores, anomaly `score`, most extreme feature and global `rank`.

    Each feature is standardised with its instrument's median and quartiles, which are robust to bad data.
    The score is the Mahalanobis distance of these z-scores, so a wide range on heavy volume, which is
    common, scores lower than the same range on zero volume. A missing feature is scored as a z-score of 0.
    """
    standardised = _compute_robust_z_scores(materialize(_build_features(bars)))
    z_scores = [F.coalesce(f"{name}_z", F.lit(0.0)) for name in FEATURES]
    abs_z = F.array(*(F.abs(z_score) for z_score in z_scores))
    top_feature = F.element_at(
        F.lit(list(FEATURES)), F.array_position(abs_z, F.array_max(abs_z)).cast("int")
    )

    inliers = standardised.filter(F.array_max(abs_z) < _MAX_INLIER_Z_SCORE)
    scored = standardised.withColumns(
        {
            "score": F.round(_mahalanobis_distance(inliers, z_scores), _SCORE_DECIMALS),
            "main_cause": F.when(F.array_max(abs_z) > 0, top_feature),
        }
    )
    return with_global_row_number(scored, [F.desc("score"), *BAR_KEY], "rank")


def _build_features(bars: DataFrame) -> DataFrame:
    """Build scale-invariant features that are approximately normal for valid bars.

    If the previous close is far from the median of the last three and the current close is back near it, the
    return is computed against that median. Otherwise every bad price would also flag the valid bar after it.
    """
    log_volume = F.when(F.col("volume") <= 0, 0.0).otherwise(F.ln("volume"))
    avg_log_volume = F.avg(log_volume).over(
        series.instrument_window().rowsBetween(-defaults.SHORT_WINDOW, -1)
    )
    prev_closes = [series.lag_bars("close", offset) for offset in (1, 2, 3)]
    with_median = bars.withColumns(
        {"prev_close": prev_closes[0], "level": F.sort_array(F.array(*prev_closes))[1]}
    )
    prev_deviation, deviation = (
        F.abs(series.pct_change(close, "level")) for close in ("prev_close", "close")
    )
    base_price = F.when(
        (prev_deviation > _PRICE_OUTLIER_THRESHOLD)
        & (deviation < _PRICE_OUTLIER_THRESHOLD),
        F.col("level"),
    ).otherwise(F.col("prev_close"))
    return with_median.select(
        *BAR_KEY,
        F.coalesce(
            series.log_ratio("close", base_price),
            series.pct_change("close", base_price),
        ).alias("return"),
        F.sqrt(F.abs(series.log_ratio("high", "low"))).alias("range"),
        (log_volume - avg_log_volume).alias("volume"),
    )


def _compute_robust_z_scores(features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score relative to its instrument's baseline."""

    def z_score(name: str) -> Column:
        scale = F.greatest(f"{name}_spread", F.lit(_MIN_SCALE))
        return ((F.col(name) - F.col(f"{name}_centre")) / scale).alias(f"{name}_z")

    return features.join(_estimate_baselines(features), "instrument_id").select(
        *BAR_KEY, *map(z_score, FEATURES)
    )


def _estimate_baselines(features: DataFrame) -> DataFrame:
    """Estimate each feature's centre and spread per instrument, shrinking short histories towards the market."""

    def summarise(name: str) -> Column:
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        return F.struct(
            F.count(name).alias("bars"),
            quartiles[1].alias("centre"),
            spread.alias("spread"),
        )

    summaries = (summarise(name).alias(name) for name in FEATURES)
    stats = materialize_as_table(features.groupBy("instrument_id").agg(*summaries))
    weighted = {
        f"{name}_{stat}": (F.col(name)[stat] * F.col(name)["bars"], F.col(name)["bars"])
        for name in FEATURES
        for stat in ("centre", "spread")
    }
    priors = stats.agg(
        *(
            F.try_divide(F.sum(total), F.sum(count))
            for total, count in weighted.values()
        )
    ).first()
    baselines = (
        (
            (F.zeroifnull(total) + _PRIOR_BARS * (prior or 0.0)) / (count + _PRIOR_BARS)
        ).alias(column)
        for (column, (total, count)), prior in zip(
            weighted.items(), priors, strict=True
        )
    )
    return stats.select("instrument_id", *baselines)


def _mahalanobis_distance(inliers: DataFrame, z_scores: list[Column]) -> Column:
    """Return the Mahalanobis distance from the origin, using the second moments of the inliers."""
    products = [x * y for x in z_scores for y in z_scores]
    moments = inliers.agg(
        *(F.coalesce(F.avg(product), F.lit(0.0)) for product in products)
    ).first()
    size = len(z_scores)
    precision = np.linalg.inv(
        np.array(list(moments)).reshape(size, size) + _RIDGE * np.eye(size)
    )
    weights = precision.ravel().tolist()
    return F.sqrt(
        sum(product * weight for product, weight in zip(products, weights, strict=True))
    )
