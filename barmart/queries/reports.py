"""Ranking and summary queries over the metrics of registered instruments."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.operators import rankings, summaries
from barmart.operators.metrics import (
    with_drawdown,
    with_metrics,
    with_moving_averages,
    with_returns,
    with_volatility,
    with_volume_ratio,
)
from barmart.operators.staging import with_ticker
from barmart.plans import analysis, marts
from barmart.plans.reporting import export
from barmart.plans.staging import sync_staging
from barmart.queries.inputs import create_temp_warehouse, read_tables
from barmart.runtime import materialize, new_scratch_path
from barmart.tables import INSTRUMENTS, MARKET_METRICS, RAW_BARS, STAGED_BARS


def analysis_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metrics mart and return the union of the nine standard reports built from it."""
    warehouse = create_temp_warehouse(spark, folder, INSTRUMENTS, STAGED_BARS)
    with warehouse.transaction() as txn:
        marts.write_mart(txn, MARKET_METRICS)
    return analysis.union_reports(analysis.build_standard_reports(warehouse.snapshot()))


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run all exports to one location before and after staging the raw table, and return the control totals."""
    warehouse = create_temp_warehouse(spark, folder, RAW_BARS, INSTRUMENTS, STAGED_BARS)
    location = new_scratch_path(spark, "exports")

    def run_export(version: int) -> DataFrame:
        totals = analysis.compute_control_totals(
            analysis.export_all(warehouse, location)
        )
        return materialize(totals.select(F.lit(version).alias("edition"), "*"))

    with warehouse.transaction() as txn:
        marts.write_marts(txn)
    initial_totals = run_export(1)
    with warehouse.transaction() as txn:
        sync_staging(txn)
        marts.write_marts(txn)
    return initial_totals.union(run_export(2))


def worst_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest daily returns, ranked both with and without nulls."""
    return _with_and_without_nulls(
        rankings.worst_returns, _load_metric_with_ticker(spark, folder, with_returns)
    )


def best_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest daily returns."""
    return rankings.best_returns(_load_metric_with_ticker(spark, folder, with_returns))


def deepest_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten days with the deepest drawdown, ranked both with and without nulls."""
    return _with_and_without_nulls(
        rankings.deepest_drawdowns,
        _load_metric_with_ticker(spark, folder, with_drawdown),
    )


def largest_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty deepest drawdown days and their closes, ranked both with and without nulls."""
    return _with_and_without_nulls(
        rankings.largest_drawdowns,
        _load_metric_with_ticker(spark, folder, with_drawdown),
    )


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten bars with the highest ratio of volume to its 20-bar moving average."""
    return rankings.volume_spikes(
        _load_metric_with_ticker(spark, folder, with_volume_ratio)
    )


def above_ma20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest bars that closed above their 20-bar moving average."""
    return rankings.get_latest_above_average(
        _load_metric_with_ticker(spark, folder, with_moving_averages)
    )


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return rankings.get_daily_movers(
        _load_metric_with_ticker(spark, folder, with_returns)
    )


def extreme_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily returns above 2%, below -2%, and beyond 5% in either direction."""
    return summaries.count_large_moves(
        _load_metric_with_ticker(spark, folder, with_returns)
    )


def yearly_avg_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean daily return per ticker and year, without compounding."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    return summaries.compute_yearly_mean(
        with_returns(bars), instruments, "return", "avg_return"
    )


def yearly_avg_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean 20-bar volatility per ticker and year."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    return summaries.compute_yearly_mean(
        with_volatility(bars), instruments, "volatility_20", "avg_volatility"
    )


def yearly_compound_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's compound return per year and its rank within that year."""
    return summaries.compute_compound_returns(
        *read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    )


def instrument_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's mean return, volatility, tail risk and maximum drawdown."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    return summaries.build_risk_summary(with_drawdown(with_returns(bars)), instruments)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per instrument with its latest close, key metrics and staleness in days."""
    return summaries.build_latest_snapshot(
        *read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    )


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard time series and read it back."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    series = summaries.build_dashboard_series(with_metrics(bars), instruments)
    return export(
        create_temp_warehouse(spark, folder), {analysis.DASHBOARD_FEED: series}
    )[analysis.DASHBOARD_FEED]


def dashboard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Export and read back the monthly, yearly and all-time dashboard totals, per ticker and market-wide."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    totals = summaries.dashboard_totals(with_returns(bars), instruments)
    return export(
        create_temp_warehouse(spark, folder), {analysis.DASHBOARD_TOTALS: totals}
    )[analysis.DASHBOARD_TOTALS]


def _with_and_without_nulls(
    rank_fn: Callable[..., DataFrame], metrics: DataFrame
) -> DataFrame:
    with_nulls, without_nulls = (
        rank_fn(metrics, drop_nulls=drop_nulls).select(
            F.lit(drop_nulls).alias("drop_nulls"), "*"
        )
        for drop_nulls in (False, True)
    )
    return with_nulls.union(without_nulls)


def _load_metric_with_ticker(
    spark: SparkSession, folder: str, metric_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Load registered instruments' bars with a metric. Tickers are joined last to keep them out of the shuffle."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    return with_ticker(metric_fn(bars), instruments)
