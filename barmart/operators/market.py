"""Market breadth and per-instrument betas.

Each trade date has a bar for every instrument, so a date's rows are never shuffled to a single task. They are
aggregated map-side, and the daily aggregates are joined back with a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import format_year
from barmart.operators import sessions
from barmart.operators.metrics import filter_valid_returns
from barmart.runtime import materialize

# At this accuracy the sketch's relative rank error is at most 1/1,000, so these two quantiles bracket the median.
_SKETCH_ACCURACY = 1_000
_MEDIAN_BRACKET = [0.495, 0.505]
_MIN_STDDEV = 1e-9


def compute_breadth(bars: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute daily advancers, decliners, mean and median valid returns, and an equal-weight index."""
    returns = filter_valid_returns(bars)
    return_col = F.col("return")
    daily_stats = returns.groupBy("trade_date").agg(
        F.count_if(return_col > 0).alias("advancers"),
        F.count_if(return_col < 0).alias("decliners"),
        F.count_if(return_col == 0).alias("unchanged"),
        F.avg(return_col).alias("mean_return"),
        F.percentile_approx(return_col, _MEDIAN_BRACKET, _SKETCH_ACCURACY).alias(
            "bracket"
        ),
    )
    daily_stats = materialize(daily_stats)
    medians = _exact_medians(returns, daily_stats.select("trade_date", "bracket"))
    index_level = base_level * F.product(1 + F.col("mean_return")).over(
        sessions.date_window()
    )
    return sessions.join_daily(daily_stats.drop("bracket"), medians).withColumn(
        "index_level", index_level
    )


def compute_betas(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Regress each instrument's valid returns on the leave-one-out mean market return, per year."""
    returns = filter_valid_returns(bars)
    daily_totals = returns.groupBy("trade_date").agg(
        F.sum("return").alias("total"), F.count("*").alias("members")
    )
    leave_one_out_mean = F.try_divide(
        F.col("total") - F.col("return"), F.col("members") - 1
    )
    moments = (
        sessions.join_daily(returns, daily_totals, how="left")
        .withColumn("market", leave_one_out_mean)
        .filter(F.isnotnull("market"))
        .groupBy("instrument_id", F.year("trade_date").alias("year"))
        .agg(
            F.count("*").alias("paired_days"),
            F.avg("return").alias("own_mean"),
            F.avg("market").alias("market_mean"),
            _null_if_near_zero(F.stddev_pop("return")).alias("own_deviation"),
            _null_if_near_zero(F.stddev_pop("market")).alias("market_deviation"),
            F.covar_pop("return", "market").alias("covariance"),
        )
    )
    covariance = F.col("covariance")
    market_stddev = F.col("market_deviation")
    beta = covariance / (market_stddev * market_stddev)
    return moments.filter(F.col("paired_days") >= min_days).select(
        "instrument_id",
        format_year("year").alias("year"),
        "paired_days",
        beta.alias("beta"),
        (F.col("own_mean") - beta * F.col("market_mean")).alias("alpha"),
        (covariance / (market_stddev * F.col("own_deviation"))).alias("correlation"),
    )


def _exact_medians(returns: DataFrame, brackets: DataFrame) -> DataFrame:
    """Compute each day's exact median, given its lower and upper bounds.

    Clamping returns to the bounds preserves the median and leaves only about 1% of each day's
    distinct values to count and sort.
    """
    clamped = F.least(F.greatest("return", F.col("bracket")[0]), F.col("bracket")[1])
    counts = (
        sessions.join_daily(returns, brackets)
        .groupBy("trade_date", clamped.alias("value"))
        .count()
    )
    day_window = Window.partitionBy("trade_date")
    # 2 * cumulative count - total count is first >= 0 at the lower median and first >= 1 at the upper median.
    centred_rank = 2 * F.sum("count").over(day_window.orderBy("value")) - F.sum(
        "count"
    ).over(day_window)
    lower, upper = (
        F.min(F.when(F.col("balance") >= threshold, F.col("value")))
        for threshold in (0, 1)
    )
    return (
        counts.withColumn("balance", centred_rank)
        .groupBy("trade_date")
        .agg(((lower + upper) / 2).alias("median_return"))
    )


def _null_if_near_zero(stddev: Column) -> Column:
    return F.when(stddev >= _MIN_STDDEV, stddev)
