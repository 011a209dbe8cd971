"""Queries that stream all files of an input table and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from barmart.operators.staging import with_is_new
from barmart.plans.marts import read_metrics_with_ticker
from barmart.queries.inputs import create_temp_warehouse, read, read_stream
from barmart.runtime import new_scratch_path
from barmart.sources.landing import read_files
from barmart.streaming import bars, candles
from barmart.tables import (
    CANDLES,
    INSTRUMENTS,
    METRIC_COLUMNS,
    RAW_BARS,
    STAGED_BARS,
    TICKER_DATE_KEY,
)


def stream_raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed candles into the raw table, keeping the latest fetch of each bar."""
    warehouse = create_temp_warehouse(spark, folder, RAW_BARS)
    candles.upsert_raw(
        read_stream(spark, folder, CANDLES), warehouse
    ).awaitTermination()
    return warehouse.read(RAW_BARS)


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the candle stream and return one row per candle."""
    scratch_path = new_scratch_path(spark, "first-deliveries")
    output_path = f"{scratch_path}/candles"
    checkpoint_path = f"{scratch_path}/checkpoint"
    candles.deduplicate(
        read_stream(spark, folder, CANDLES), output_path, checkpoint_path
    ).awaitTermination()
    return read_files(spark, output_path, CANDLES)


def stream_instrument_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Register streamed tickers and return all instruments with their first and last fetch times."""
    warehouse = create_temp_warehouse(spark, folder, INSTRUMENTS)
    candles.register_tickers(
        read_stream(spark, folder, CANDLES), warehouse
    ).awaitTermination()
    instruments, activity = map(
        warehouse.snapshot().read, (INSTRUMENTS, candles.TICKER_ACTIVITY)
    )
    return (
        with_is_new(instruments, read(spark, folder, INSTRUMENTS))
        .join(activity, "ticker", "left")
        .select(
            "ticker",
            "instrument_id",
            "exchange",
            "currency",
            "is_new",
            *activity.columns[1:],
        )
    )


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries and data quality issues per hour in the candle stream."""
    warehouse = create_temp_warehouse(spark, folder)
    candles.monitor_feed(
        read_stream(spark, folder, CANDLES), warehouse
    ).awaitTermination()
    return warehouse.read(candles.FEED_QUALITY)


def stream_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw bars through staging and return the refreshed metrics mart."""
    warehouse = create_temp_warehouse(spark, folder)
    bars.refresh_layers(
        read_stream(spark, folder, RAW_BARS), warehouse
    ).awaitTermination()
    return read_metrics_with_ticker(warehouse).select(
        *TICKER_DATE_KEY, "close", *METRIC_COLUMNS
    )


def stream_latest_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Track each instrument's latest close, peak, drawdown and cumulative return over the bar stream."""
    warehouse = create_temp_warehouse(spark, folder)
    bars.track_drawdown(
        read_stream(spark, folder, STAGED_BARS), warehouse
    ).awaitTermination()
    return warehouse.read(bars.LATEST_DRAWDOWN)


def stream_extreme_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for moves beyond 5% that remain active after all bars are processed."""
    warehouse = create_temp_warehouse(spark, folder, INSTRUMENTS)
    bars.alert_extreme_moves(
        read_stream(spark, folder, STAGED_BARS), warehouse
    ).awaitTermination()
    return warehouse.read(bars.ALERTS)
