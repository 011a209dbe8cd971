"""Summaries per instrument and period.

They aggregate by instrument id first, which preserves the partitioning of the metrics, and then join the
tickers to the much smaller result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions import series
from barmart.functions.dates import format_year
from barmart.functions.values import count_where
from barmart.operators.metrics import with_returns
from barmart.operators.ordering import with_descending_rank
from barmart.operators.staging import with_ticker
from barmart.tables import TICKER_DATE_KEY

ROLLUP_LABEL = "ALL"
DASHBOARD_SERIES_COLUMNS = (
    "close",
    "return",
    "cumulative_return",
    "volatility_20",
    "volatility_50",
    "drawdown",
    "volume_ratio_20",
)
_DAYS_IN_52_WEEKS = 364


def compute_yearly_mean(
    metrics: DataFrame, instruments: DataFrame, metric_col: str, output_col: str
) -> DataFrame:
    """Return the mean of `metric_col` per ticker and calendar year as `output_col`, sorted by year."""
    means_df = metrics.groupBy("instrument_id", _year()).agg(
        F.avg(metric_col).alias(output_col)
    )
    ticker_means_df = with_ticker(means_df, instruments).select(
        "ticker", format_year("year").alias("year"), output_col
    )
    return ticker_means_df.orderBy("year", "ticker")


def count_large_moves(metrics: DataFrame) -> DataFrame:
    """Return one row of overlapping counts: gains above 2%, losses beyond 2%, and moves beyond 5%."""
    daily_return = F.col("return")
    return metrics.agg(
        count_where(daily_return > defaults.NOTABLE_MOVE).alias("days_above_2pct"),
        count_where(daily_return < -defaults.NOTABLE_MOVE).alias(
            "days_below_minus2pct"
        ),
        count_where(F.abs(daily_return) > defaults.EXTREME_MOVE).alias("extreme_moves"),
    )


def compute_compound_returns(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each ticker's annual return from the last positive close of each year, and its rank that year."""
    yearly_closes_df = (
        bars.filter(F.col("close") > 0)
        .groupBy("instrument_id", _year())
        .agg(
            F.min_by("close", "trade_date").alias("start_close"),
            F.max_by("close", "trade_date").alias("end_close"),
        )
    )
    year_window = Window.partitionBy("instrument_id").orderBy("year")
    base_closes_df = yearly_closes_df.withColumn(
        "base_close", F.coalesce(F.lag("end_close").over(year_window), "start_close")
    )
    returns_df = with_ticker(base_closes_df, instruments).select(
        "ticker",
        format_year("year").alias("year"),
        "base_close",
        "end_close",
        series.pct_change("end_close", "base_close").alias("year_return"),
    )
    return with_descending_rank(
        returns_df, "year", "year_return", "ticker", "year_rank"
    )


def build_risk_summary(
    metrics: DataFrame, instruments: DataFrame, tail_divisor: int = 20
) -> DataFrame:
    """Compute mean return, volatility, VaR, expected shortfall and maximum drawdown per ticker with returns.

    The tail is the worst `1 / tail_divisor` of a ticker's returns, with the row count rounded up.
    """
    return_window = Window.partitionBy("instrument_id").orderBy(
        F.asc_nulls_last("return")
    )
    unbounded_window = return_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_tail = F.row_number().over(return_window) <= F.ceil(
        F.count("return").over(unbounded_window) / tail_divisor
    )
    stats_df = (
        metrics.withColumn("tail_return", F.when(in_tail, F.col("return")))
        .groupBy("instrument_id")
        .agg(
            F.count("return").alias("return_days"),
            F.avg("return").alias("mean_return"),
            (F.stddev_pop("return") * math.sqrt(defaults.SESSIONS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            F.max("tail_return").alias("value_at_risk"),
            F.avg("tail_return").alias("expected_shortfall"),
            F.min("drawdown").alias("max_drawdown"),
        )
        .filter(F.col("return_days") > 0)
    )
    return with_ticker(stats_df, instruments).select("ticker", *stats_df.columns[1:])


def build_latest_snapshot(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each instrument's metrics as of its latest bar, and its lag in days behind the latest date overall.

    Only the last window per instrument is needed, so it is aggregated once instead of computed for every bar.
    """
    unbounded_window = series.instrument_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = with_returns(bars).withColumns(
        {
            "in_frame": series.lead_bars("trade_date", defaults.SHORT_WINDOW).isNull(),
            "in_year": F.datediff(
                F.max("trade_date").over(unbounded_window), "trade_date"
            )
            <= _DAYS_IN_52_WEEKS,
        }
    )
    in_frame = F.col("in_frame")
    in_year = F.col("in_year")
    close = F.col("close")
    latest_df = flagged_df.groupBy("instrument_id").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by(close, "trade_date").alias("close"),
        F.max_by("return", "trade_date").alias("return"),
        F.avg(F.when(in_frame, close)).alias("ma_20"),
        F.stddev_pop(F.when(in_frame, F.col("return"))).alias("volatility_20"),
        series.pct_change(F.max_by(close, "trade_date"), F.max(close)).alias(
            "drawdown"
        ),
        F.max(F.when(in_year, close)).alias("high_52w"),
        F.min(F.when(in_year, close)).alias("low_52w"),
    )
    days_behind = F.datediff(bars.agg(F.max("trade_date")).scalar(), "trade_date")
    return instruments.join(latest_df, "instrument_id", "left").select(
        *TICKER_DATE_KEY, days_behind.alias("days_behind"), *latest_df.columns[2:]
    )


def build_dashboard_series(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the dashboard's time series, with one row per ticker and date."""
    return with_ticker(metrics, instruments).select(
        *TICKER_DATE_KEY, *DASHBOARD_SERIES_COLUMNS
    )


def dashboard_totals(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time totals per ticker and for the market.

    Bars are aggregated once per instrument and month, then rolled up to the coarser levels. Each
    instrument has one row per period, so the row count equals the distinct instrument count.
    """
    monthly_df = metrics.groupBy(
        "instrument_id", _year(), F.month("trade_date").alias("month")
    ).agg(
        F.count("*").alias("bars"),
        F.sum("volume").alias("total_volume"),
        F.sum("return").alias("return_sum"),
        F.count("return").alias("return_days"),
        F.count_if(F.abs("return") > defaults.EXTREME_MOVE).alias("extreme_moves"),
    )
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in monthly_df.columns[3:]]
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        format_year("year"),
        F.lit(ROLLUP_LABEL),
    )
    instrument_totals_df = (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("instrument_id", "period")
        .agg(*sum_exprs)
    )
    scopes = F.create_map(
        F.lit("ticker"), "ticker", F.lit("market"), F.lit(ROLLUP_LABEL)
    )
    totals_df = (
        with_ticker(instrument_totals_df, instruments)
        .select(
            F.explode(scopes).alias("scope", "ticker"), *instrument_totals_df.columns
        )
        .groupBy("scope", "ticker", "period")
        .agg(F.count("*").alias("instruments"), *sum_exprs)
    )
    avg_return = F.try_divide("return_sum", "return_days").alias("avg_return")
    return totals_df.select(
        "scope",
        "ticker",
        "period",
        "instruments",
        "bars",
        "total_volume",
        avg_return,
        "extreme_moves",
    )


def _year() -> Column:
    return F.year("trade_date").alias("year")
