"""Approximate aggregates and sampling. Sketches merge map-side and stay small regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import to_utc_date, format_year
from barmart.operators.loading import filter_valid_keys
from barmart.tables import BAR_KEY, TICKER_DATE_KEY

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def estimate_return_quantiles(
    metrics: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate yearly return percentiles across all instruments, with relative rank error at most `1 / accuracy`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    yearly_stats = (
        metrics.filter(F.isnotnull("return"))
        .groupBy(F.year("trade_date").alias("year"))
        .agg(
            F.count("*").alias("return_days"),
            F.percentile_approx("return", quantiles, accuracy).alias("estimates"),
        )
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return yearly_stats.select("*", pairs.alias("percentile", "estimate")).select(
        format_year("year").alias("year"), "percentile", "return_days", "estimate"
    )


def estimate_feed_coverage(candles: DataFrame, precision: int = 14) -> DataFrame:
    """Count deliveries and estimate distinct tickers, ticker-days and cumulative ticker-days per UTC fetch date.

    The cumulative estimate unions the daily HyperLogLog sketches, one row per day, so the candles are
    scanned once. With `2 ** precision` registers the standard error is about `1 / sqrt(2 ** precision)`.
    """
    daily_sketches = (
        filter_valid_keys(candles)
        .groupBy(to_utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("deliveries"),
            # Hash the values first because HLL sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("ticker"), precision).alias("ticker_sketch"),
            F.hll_sketch_agg(F.xxhash64(*TICKER_DATE_KEY), precision).alias(
                "day_sketch"
            ),
        )
    )
    cumulative_sketch = F.hll_union_agg("day_sketch").over(Window.orderBy("fetch_date"))
    return daily_sketches.select(
        "fetch_date",
        "deliveries",
        F.hll_sketch_estimate("ticker_sketch").alias("tickers"),
        F.hll_sketch_estimate("day_sketch").alias("ticker_days"),
        F.hll_sketch_estimate(cumulative_sketch).alias("ticker_days_so_far"),
    )


def sample_by_instrument_year(
    bars: DataFrame, sample_size: int = 5, seed: int = 1
) -> DataFrame:
    """Take a stratified sample of up to `sample_size` bars per instrument and year, and add each group's size.

    Rows are ranked by a seeded hash of the key, so the sample does not depend on row order or partitioning.
    """
    group_window = Window.partitionBy("instrument_id", "year")
    sample_window = group_window.orderBy(
        F.xxhash64(F.lit(seed), *BAR_KEY), "trade_date"
    )
    unbounded_window = sample_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bars.withColumn("year", F.year("trade_date")).withColumns(
        {
            "draw": F.row_number().over(sample_window),
            "group_bars": F.count("*").over(unbounded_window),
        }
    )
    return ranked.filter(F.col("draw") <= sample_size).drop("year", "draw")
