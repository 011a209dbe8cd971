"""Queries that check constraints and data quality in the raw and staging layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart import defaults
from barmart.operators import constraints, loading, raw_quality, staged_quality, staging
from barmart.plans import maintenance, raw
from barmart.queries.inputs import create_temp_warehouse, read, read_tables
from barmart.tables import (
    CANDLES,
    INSTRUMENTS,
    RAW_BARS,
    STAGED_BARS,
    TICKER_DATE_KEY,
    VALUES,
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per required column in the candles and stored tables. Batches with violations are rejected."""
    batch = loading.with_raw_defaults(
        loading.with_trade_date(read(spark, folder, CANDLES))
    )
    maintenance.try_insert(
        create_temp_warehouse(spark, folder, RAW_BARS), RAW_BARS, batch
    )
    null_counts = {
        CANDLES.name: constraints.count_required_nulls(batch, TICKER_DATE_KEY)
    } | {
        table.name: constraints.count_required_nulls(
            read(spark, folder, table), table.required
        )
        for table in (RAW_BARS, INSTRUMENTS, STAGED_BARS)
    }
    table_reports = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in null_counts.items()
    )
    return reduce(DataFrame.union, table_reports)


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that appending the candles to the raw table would duplicate. Batches with violations are rejected."""
    batch = loading.with_raw_defaults(
        loading.filter_valid_keys(read(spark, folder, CANDLES))
    )
    maintenance.try_insert(
        create_temp_warehouse(spark, folder, RAW_BARS), RAW_BARS, batch
    )
    existing_bars = read(spark, folder, RAW_BARS).filter(
        F.col("source") == defaults.SOURCE
    )
    return constraints.find_duplicate_keys(batch, existing_bars, TICKER_DATE_KEY)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged bars with no matching instrument. Batches with violations are rejected."""
    bars, instruments = read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    maintenance.try_insert(
        create_temp_warehouse(spark, folder, INSTRUMENTS), STAGED_BARS, bars
    )
    return constraints.find_orphans(bars, instruments)


def raw_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return a combined report of the raw layer's duplicates, null counts, anomalies and coverage."""
    return raw.raw_checks(create_temp_warehouse(spark, folder, RAW_BARS))


def raw_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ticker-date pairs in the raw table."""
    return raw_quality.find_duplicates(read(spark, folder, RAW_BARS))


def raw_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null prices and volumes across the raw table."""
    return raw_quality.count_nulls(read(spark, folder, RAW_BARS))


def raw_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw bars with an inverted high-low range or non-positive volume."""
    return raw_quality.count_anomalies(read(spark, folder, RAW_BARS))


def raw_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range and row count of each raw ticker, sorted by ticker."""
    return raw_quality.compute_coverage(read(spark, folder, RAW_BARS)).orderBy("ticker")


def raw_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trading days in each ticker's raw history."""
    return raw_quality.find_gaps(read(spark, folder, RAW_BARS))


def refetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each ticker's nearby gaps into date ranges, one per refetch request."""
    return raw_quality.build_refetch_ranges(raw_gaps(spark, folder))


def source_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker-date pairs where raw sources conflict, along with the source selected for staging."""
    return raw_quality.find_source_conflicts(read(spark, folder, RAW_BARS))


def ticker_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw tickers that differ only in case or surrounding whitespace and so become separate instruments."""
    return raw_quality.find_ticker_variants(
        *read_tables(spark, folder, RAW_BARS, INSTRUMENTS)
    )


def bad_bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and suspect raw bars separately and return the quarantined bars with their failure reasons."""
    outputs = raw.quarantine_suspect_bars(
        create_temp_warehouse(spark, folder, RAW_BARS)
    )
    return outputs["raw_bars_quarantine"].drop("ingested_at")


def instrument_list(spark: SparkSession, folder: str) -> DataFrame:
    """List instruments with their exchange, currency and creation time, sorted by ticker."""
    return staging.list_instruments(read(spark, folder, INSTRUMENTS))


def staging_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range and bar count of each staged instrument."""
    return _select_profile_columns(spark, folder, "min_date", "max_date", "total_rows")


def staging_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null prices and volumes per staged instrument."""
    return _select_profile_columns(
        spark, folder, *(f"null_{column}" for column in VALUES)
    )


def staging_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid price ranges and volumes per staged instrument."""
    return _select_profile_columns(spark, folder, *staged_quality.STAGED_RULES)


def staging_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate instrument-date pairs within the staged bars and within the incoming rows."""
    return staged_quality.duplicates(
        *read_tables(spark, folder, STAGED_BARS, INSTRUMENTS, RAW_BARS)
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging against raw, counting missing, extra and mismatched rows per ticker."""
    return staged_quality.reconcile(
        *read_tables(spark, folder, RAW_BARS, INSTRUMENTS, STAGED_BARS)
    )


def stale_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more bars with an unchanged close, indicating a trading suspension or a stale feed."""
    return staged_quality.find_stale_runs(read(spark, folder, STAGED_BARS))


def price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find closes that at least double or halve, distinguishing one-day price spikes from level shifts."""
    return staged_quality.find_price_jumps(read(spark, folder, STAGED_BARS))


def split_adjusted_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute split-adjusted closes, setting one-day price spikes to null."""
    return staged_quality.compute_adjusted_closes(read(spark, folder, STAGED_BARS))


def _select_profile_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    profile = staged_quality.profile_bars(
        *read_tables(spark, folder, STAGED_BARS, INSTRUMENTS)
    )
    return profile.select("ticker", *columns)
