"""Queries over the landed candles and their load requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.operators import loading, revisions
from barmart.plans import raw
from barmart.queries.inputs import create_temp_warehouse, read, read_tables
from barmart.sources import decoding
from barmart.tables import (
    CANDLE_CSV_LINES,
    CANDLE_RESPONSES,
    CANDLES,
    LOAD_REQUESTS,
    RAW_BARS,
    TICKER_DATE_KEY,
    VALUES,
)


def candle_scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse JSON feed responses into typed candles, with one flagged row per malformed response."""
    return decoding.decode_responses(read(spark, folder, CANDLE_RESPONSES)).drop(
        "fetched_at"
    )


def candle_scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV lines into typed candles, keeping the text of malformed lines in `bad_line`."""
    return decoding.decode_csv_lines(read(spark, folder, CANDLE_CSV_LINES))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union candles with valid dates from all three landing formats into one stored batch, keeping duplicates."""
    feeds = {
        "table": read(spark, folder, CANDLES),
        "json": candle_scan_json(spark, folder).filter("readable"),
        "csv": candle_scan_csv(spark, folder).filter(F.isnull("bad_line")),
    }
    return raw.store_combined_batch(create_temp_warehouse(spark, folder), feeds)


def candles_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert distinct candles to raw table rows, flagging those without a ticker or a valid date."""
    return loading.to_raw_rows(read(spark, folder, CANDLES))


def request_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct candles that match their load request's tickers and date range."""
    candles, requests = read_tables(spark, folder, CANDLES, LOAD_REQUESTS)
    deduped = (
        loading.with_trade_date(candles)
        .select("candle_id", "load_id", *TICKER_DATE_KEY, "close")
        .distinct()
    )
    return loading.filter_requested(deduped, requests).select(*deduped.columns)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetched candles per load and requested ticker, including zero counts."""
    candles, requests = read_tables(spark, folder, CANDLES, LOAD_REQUESTS)
    return loading.summarize_fetch_counts(
        loading.count_landed_candles(candles, requests), requests
    )


def load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load's status (applied, rolled back, no tickers or no data) and upserted row count."""
    candles, requests = read_tables(spark, folder, CANDLES, LOAD_REQUESTS)
    return loading.summarize_load_outcomes(
        loading.count_landed_candles(candles, requests), requests
    )


def raw_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all candles into the raw table and report which rows were inserted, updated or unchanged."""
    actions = raw.upsert_batch(
        create_temp_warehouse(spark, folder, RAW_BARS), read(spark, folder, CANDLES)
    )
    return actions.select(
        *TICKER_DATE_KEY, "action", *VALUES, "old_close", "old_volume"
    )


def candle_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each daily bar with its validity interval (SCD Type 2)."""
    return revisions.build_bar_versions(read(spark, folder, CANDLES))
