"""K-means clustering of instruments by volatility and liquidity."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.metrics import with_valid_return
from barmart.runtime import materialize, run_concurrently

_FEATURES = ("volatility", "liquidity")
_POINTS_PER_TASK = 500_000
# A standard deviation below this fraction of the mean is rounding error, so the feature is dropped as constant.
_CONSTANT_TOLERANCE = 1e-14


def build_risk_profiles(bars: DataFrame, min_returns: int = 50) -> DataFrame:
    """Compute each instrument's volatility of valid returns and its liquidity (mean log traded value)."""
    stats = (
        with_valid_return(bars)
        .groupBy("instrument_id")
        .agg(
            F.count("return").alias("returns"),
            F.stddev_pop("return").alias("volatility"),
            F.avg(F.ln("close") + F.ln("volume")).alias("liquidity"),
        )
    )
    return stats.filter(
        (F.col("returns") >= min_returns) & F.isnotnull("liquidity")
    ).drop("returns")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add `cluster`, numbered from 0 by ascending volatility, using the best of several seeded k-means runs.

    Seeded sampling depends on partitioning and row order, so rows are first repartitioned and sorted by id.
    """
    profiles = materialize(profiles)
    count, *moments = profiles.agg(
        F.count("*"), *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments, strict=True)
        if count and stddev > _CONSTANT_TOLERANCE * abs(mean)
    ]
    if not standardised:
        return profiles.withColumn("cluster", F.lit(0))

    points = materialize(
        profiles.withColumn("features", array_to_vector(F.array(*standardised)))
        .repartition(math.ceil(count / _POINTS_PER_TASK), "instrument_id")
        .sortWithinPartitions("instrument_id")
    )
    estimators = (
        KMeans(k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=_model_selection_key)

    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centres).index(centre) for centre in centres])
    return best_model.transform(points).select(
        *profiles.columns, F.get(cluster_ids, "prediction").alias("cluster")
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest within-cluster sum of squares."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
