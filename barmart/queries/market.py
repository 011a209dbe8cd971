"""Market-wide queries: exact and approximate statistics, sampling and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmart.models import (
    anomalies,
    clusters,
    extreme_moves,
    factor,
    forecast,
    histories,
    regimes,
)
from barmart.operators import correlation, estimates, events, market, metrics
from barmart.queries.inputs import read, read_staged_bars
from barmart.tables import CANDLES

# Models train on data before this date and predict from this date onward.
TRAINING_CUTOFF = date(2025, 7, 1)


def market_breadth_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily advancers, decliners, mean and median returns, and the equal-weight index level."""
    return market.compute_breadth(read_staged_bars(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's yearly beta against the rest of the market."""
    return market.compute_betas(read_staged_bars(spark, folder))


def volume_spike_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean returns from five bars before a volume spike to ten bars after it."""
    return events.compute_returns_around_spikes(read_staged_bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of all daily returns per year, including the tails."""
    return estimates.estimate_return_quantiles(
        metrics.with_returns(read_staged_bars(spark, folder))
    )


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of the tickers and ticker-date pairs in the feed."""
    return estimates.estimate_feed_coverage(read(spark, folder, CANDLES))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible stratified sample of five bars per instrument and year."""
    return estimates.sample_by_instrument_year(read_staged_bars(spark, folder))


def approx_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find instrument pairs with a return correlation of at least 0.9 within a year."""
    return correlation.find_correlated_pairs(_load_yearly_series(spark, folder))


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each year's graph of highly correlated instruments."""
    return correlation.find_comovement_groups(_load_yearly_series(spark, folder))


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's loading on the dominant market factor per year."""
    return factor.compute_factor_loadings(_load_yearly_series(spark, folder))


def clipped_return_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's average return and volatility, removing outliers by iterative sigma clipping."""
    return histories.compute_sigma_clipped_stats(read_staged_bars(spark, folder))


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH model per instrument and forecast volatility for the next bar."""
    return histories.fit_garch_models(read_staged_bars(spark, folder))


def volatility_forecast(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and realized volatility over the next 20 bars, from `cutoff` onward."""
    return forecast.train_and_forecast(read_staged_bars(spark, folder), cutoff)


def extreme_move_classifier(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted probability of a move exceeding 5% and the actual outcome, from `cutoff` onward."""
    return extreme_moves.train_and_predict(read_staged_bars(spark, folder), cutoff)


def risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group instruments into four clusters by volatility and liquidity."""
    return clusters.cluster_profiles(
        clusters.build_risk_profiles(read_staged_bars(spark, folder))
    )


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank bars by anomaly score, based on return, range and volume relative to the instrument's history."""
    return anomalies.score_anomalies(read_staged_bars(spark, folder))


def market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each trading day's market regime as calm or turbulent."""
    return regimes.label_regimes(
        regimes.compute_daily_turbulence(read_staged_bars(spark, folder))
    )


def _load_yearly_series(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.build_yearly_series(read_staged_bars(spark, folder))
