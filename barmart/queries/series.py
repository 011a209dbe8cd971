"""Time series queries over each instrument's staged bars."""

from pyspark.sql import DataFrame, SparkSession

from barmart.operators import events, metrics, resampling
from barmart.queries.inputs import read_staged_bars
from barmart.tables import BAR_KEY


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's simple and log return relative to the previous bar."""
    df = metrics.with_returns(read_staged_bars(spark, folder))
    return df.select(*BAR_KEY, "close", "prev_close", "return", "log_return")


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's cumulative return since the instrument's first bar."""
    df = metrics.with_cumulative_return(read_staged_bars(spark, folder))
    return df.select(*BAR_KEY, "close", "first_close", "cumulative_return")


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling standard deviation of daily returns over 20 and 50 bars."""
    df = metrics.with_volatility(read_staged_bars(spark, folder))
    return df.select(*BAR_KEY, "volatility_20", "volatility_50")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar and 50-bar moving averages of the close."""
    df = metrics.with_moving_averages(read_staged_bars(spark, folder))
    return df.select(*BAR_KEY, "close", "ma_20", "ma_50")


def volume_ratio_20(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of each bar's volume to its 20-bar moving average."""
    df = metrics.with_volume_ratio(read_staged_bars(spark, folder))
    return df.select(*BAR_KEY, "volume", "avg_volume_20", "volume_ratio_20")


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's drawdown from the running maximum close."""
    df = metrics.with_drawdown(read_staged_bars(spark, folder))
    return df.select(*BAR_KEY, "close", "rolling_max_close", "drawdown")


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted volatility over each instrument's full history."""
    return metrics.with_ewma_volatility(read_staged_bars(spark, folder)).select(
        *BAR_KEY, "ewma_volatility"
    )


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return resampling.resample_bars(read_staged_bars(spark, folder))


def filled_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align all instruments to one trading calendar and forward-fill missing closes."""
    return resampling.forward_fill_closes(read_staged_bars(spark, folder))


def moving_average_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars where the close crosses its 20-bar moving average, or that average crosses the 50-bar one."""
    return events.find_crossovers(
        metrics.with_moving_averages(read_staged_bars(spark, folder))
    )


def drawdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough, depth, duration and recovery date."""
    return events.find_drawdown_episodes(read_staged_bars(spark, folder))
