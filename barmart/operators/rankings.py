"""Top-N rankings over metrics that include a ticker column.

Each task keeps only its local top N, which avoids a full sort. Nulls sort below every number, and ties are
broken by ticker, then date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.series import is_above
from barmart.tables import TICKER_DATE_KEY

# Volume ratios are compared at this precision so that floating-point error does not break ties.
_RATIO_DECIMALS = 9


def worst_returns(
    metrics: DataFrame, count: int = 10, drop_nulls: bool = False
) -> DataFrame:
    """Return the lowest returns in percent. Nulls come first unless `drop_nulls` is set."""
    candidates_df = metrics.filter(F.isnotnull("return")) if drop_nulls else metrics
    return _with_return_pct(
        _get_top_n(candidates_df, F.asc_nulls_first("return"), count, "return")
    )


def best_returns(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest returns in percent."""
    return _with_return_pct(
        _get_top_n(metrics, F.desc_nulls_last("return"), count, "return")
    )


def largest_drawdowns(
    metrics: DataFrame, count: int = 20, drop_nulls: bool = False
) -> DataFrame:
    """Return the largest drawdowns with their closes. Nulls come first unless `drop_nulls` is set."""
    candidates_df = metrics.filter(F.isnotnull("drawdown")) if drop_nulls else metrics
    return _get_top_n(
        candidates_df, F.asc_nulls_first("drawdown"), count, "close", "drawdown"
    )


def deepest_drawdowns(
    metrics: DataFrame, count: int = 10, drop_nulls: bool = False
) -> DataFrame:
    """Return `largest_drawdowns` without the `close` column."""
    return largest_drawdowns(metrics, count, drop_nulls).drop("close")


def volume_spikes(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the bars with the highest ratio of volume to its trailing average."""
    rounded_df = metrics.withColumn(
        "compared", F.rint(F.col("volume_ratio_20") * 10**_RATIO_DECIMALS)
    )
    return _get_top_n(
        rounded_df, F.desc_nulls_last("compared"), count, "volume_ratio_20"
    )


def get_latest_above_average(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest bars that closed above their 20-bar moving average."""
    return _get_top_n(
        metrics.filter(is_above("close", "ma_20")),
        F.desc("trade_date"),
        count,
        "close",
        "ma_20",
    )


def get_daily_movers(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers.

    Spark also applies the rank filter before the shuffle, so a task emits at most `count` rows per day and side.
    """
    daily_return = F.col("return")
    movers_df = metrics.filter(daily_return != 0).withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    ranked_df = movers_df.select(
        "trade_date",
        "side",
        F.row_number().over(rank_window).alias("position"),
        "ticker",
        daily_return,
    )
    return ranked_df.filter(F.col("position") <= count)


def _get_top_n(
    df: DataFrame, primary_sort: Column, count: int, *columns: str
) -> DataFrame:
    sort_cols = [primary_sort, *TICKER_DATE_KEY]
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        df.orderBy(*sort_cols)
        .limit(count)
        .select(position.alias("position"), *TICKER_DATE_KEY, *columns)
    )


def _with_return_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("return_pct", F.col("return") * 100).drop("return")
