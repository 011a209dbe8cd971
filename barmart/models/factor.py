"""Yearly market factor: the first principal component of each year's return series.

A year can have any number of series but at most 366 sessions, so the component is computed from the
sessions' Gram matrix, which is summed from per-task partial matrices and is never larger than 367 by 367.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import format_year
from barmart.operators.tiles import as_matrix

_GRAM_SCHEMA = "year int, gram binary"
# Number of partial matrices merged per task before the final aggregation.
_FAN_IN = 256


def compute_factor_loadings(series: DataFrame, min_series: int = 3) -> DataFrame:
    """Compute each series' correlation with its year's factor, and the factor's explained variance ratio.

    `series` comes from `correlation.build_yearly_series`. The sign is chosen so a year's loadings sum to at least 0.
    """
    factors = (
        series.select("year", "vector")
        .mapInPandas(_compute_partial_grams, _GRAM_SCHEMA)
        .withColumn("branch", F.floor(F.spark_partition_id() / _FAN_IN))
        .groupBy("year", "branch")
        .applyInPandas(_merge_grams, _GRAM_SCHEMA)
        .groupBy("year")
        .applyInPandas(
            _extract_factor,
            "year int, series bigint, factor binary, explained_share double",
        )
        .where(F.col("series") >= min_series)
    )
    loading = F.pandas_udf(_dot_products, "double")("vector", "factor")
    # One row per year, so the broadcast does not grow with the number of instruments.
    return series.join(F.broadcast(factors), "year").select(
        format_year("year").alias("year"),
        "instrument_id",
        loading.alias("loading"),
        "explained_share",
    )


def _compute_partial_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield a partition's Gram matrix per year. A column of ones puts the vector sum and count in its last row."""
    grams: dict[int, np.ndarray] = {}
    for batch in batches:
        for year, vectors in batch.groupby("year")["vector"]:
            matrix = np.column_stack([as_matrix(vectors), np.ones(len(vectors))])
            grams[year] = grams.get(year, 0) + matrix.T @ matrix
    for year, gram in grams.items():
        yield pd.DataFrame({"year": [year], "gram": [gram.tobytes()]})


def _merge_grams(partials: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {"year": [partials["year"].iat[0]], "gram": [_total(partials).tobytes()]}
    )


def _extract_factor(partials: pd.DataFrame) -> pd.DataFrame:
    gram = _total(partials)
    vector_sum, count = gram[-1, :-1], gram[-1, -1]
    variances, components = np.linalg.eigh(gram[:-1, :-1])
    factor = (
        components[:, -1] if components[:, -1] @ vector_sum >= 0 else -components[:, -1]
    )
    return pd.DataFrame(
        {
            "year": [partials["year"].iat[0]],
            "series": [int(count)],
            "factor": [factor.tobytes()],
            "explained_share": [variances[-1] / count],
        }
    )


def _dot_products(vectors: pd.Series, others: pd.Series) -> pd.Series:
    pairs = zip(vectors, others, strict=True)
    return pd.Series(
        [np.frombuffer(left) @ np.frombuffer(right) for left, right in pairs],
        dtype=float,
    )


def _total(partials: pd.DataFrame) -> np.ndarray:
    flat = sum(np.frombuffer(gram) for gram in partials["gram"])
    return flat.reshape(math.isqrt(len(flat)), -1)
