"""Queries that run a warehouse job on the input tables and return its persisted output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barmart.operators.staging import with_instrument_id, with_is_new, with_ticker
from barmart.plans import feeds, loads, maintenance, marts, raw, recovery, staging
from barmart.plans.analysis import YEARLY_TRADING_SUMMARY
from barmart.queries.inputs import create_temp_warehouse, read, read_tables
from barmart.runtime import materialize
from barmart.sources.warehouse import Warehouse
from barmart.tables import (
    BAR_KEY,
    CANDLE_CSV_LINES,
    CANDLE_RESPONSES,
    CANDLES,
    INSTRUMENTS,
    LOAD_REQUESTS,
    MARKET_DATA,
    MARKET_METRICS,
    METRIC_COLUMNS,
    RAW_BARS,
    STAGED_BARS,
    TICKER_DATE_KEY,
    VALUES,
    WAREHOUSE_TABLES,
    Table,
)

# Fixed timestamp for jobs that record their run time in each row, so results are reproducible.
RUN_TIME = datetime(2026, 3, 17, tzinfo=UTC)

_STORED_LAYERS = (RAW_BARS, INSTRUMENTS, STAGED_BARS)


def raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply or reject each requested load atomically and return the raw table."""
    warehouse = create_temp_warehouse(spark, folder, RAW_BARS)
    raw.run_raw_load(warehouse, *read_tables(spark, folder, CANDLES, LOAD_REQUESTS))
    return warehouse.read(RAW_BARS)


def response_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load or reject each unparsed feed response atomically and return the raw table."""
    warehouse = create_temp_warehouse(spark, folder, RAW_BARS)
    feeds.load_responses(warehouse, read(spark, folder, CANDLE_RESPONSES))
    return warehouse.read(RAW_BARS)


def csv_feed_load(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Load or reject each CSV feed file atomically, skipping malformed lines, and return the raw table."""
    warehouse = create_temp_warehouse(spark, folder, RAW_BARS)
    feeds.load_csv_lines(warehouse, read(spark, folder, CANDLE_CSV_LINES), now)
    return warehouse.read(RAW_BARS)


def instrument_insert(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Assign the next available IDs to new tickers in the raw table and return all instruments."""
    instruments = staging.run_instrument_insert(
        create_temp_warehouse(spark, folder, RAW_BARS, INSTRUMENTS), now
    )
    return instruments.select(
        "ticker", "instrument_id", "exchange", "currency", "created_at", "is_new"
    )


def resolve_instrument_id(spark: SparkSession, folder: str) -> DataFrame:
    """Look up instrument IDs for raw rows from all sources, dropping unknown tickers."""
    resolved = with_instrument_id(*read_tables(spark, folder, RAW_BARS, INSTRUMENTS))
    return resolved.select(*BAR_KEY, "source", *VALUES)


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw table into staging and return the staged bars joined to their instruments."""
    warehouse = create_temp_warehouse(spark, folder, *_STORED_LAYERS)
    staging.run_staging_load(warehouse)
    bars, instruments = map(warehouse.snapshot().read, (STAGED_BARS, INSTRUMENTS))
    return bars.join(instruments, "instrument_id").select(
        *TICKER_DATE_KEY, "instrument_id", "exchange", "currency", *VALUES
    )


def mart_market_data(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the market data mart: bars of known instruments with the previous close."""
    warehouse = create_temp_warehouse(spark, folder, INSTRUMENTS, STAGED_BARS)
    with warehouse.transaction() as txn:
        marts.write_mart(txn, MARKET_DATA)
    return warehouse.read(MARKET_DATA)


def mart_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both marts from the staged bars and return the metrics mart."""
    warehouse = create_temp_warehouse(spark, folder, INSTRUMENTS, STAGED_BARS)
    marts.run_mart_rebuild(warehouse)
    return warehouse.read(MARKET_METRICS)


def mart_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both marts and return their row counts and date range."""
    return marts.run_mart_rebuild(
        create_temp_warehouse(spark, folder, INSTRUMENTS, STAGED_BARS)
    )["report_mart_summary"]


def mart_partial_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics merged into the existing marts when the raw table is loaded into staging."""
    warehouse = create_temp_warehouse(spark, folder, *_STORED_LAYERS)
    with warehouse.transaction() as txn:
        marts.write_marts(txn)
    refreshed = with_ticker(
        marts.partial_refresh(warehouse), warehouse.read(INSTRUMENTS)
    )
    return refreshed.select(*TICKER_DATE_KEY, "changed_from", "close", *METRIC_COLUMNS)


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from only the requested candles and return its metrics."""
    warehouse = create_temp_warehouse(spark, folder)
    loads.full_rebuild(warehouse, *read_tables(spark, folder, CANDLES, LOAD_REQUESTS))
    return marts.read_metrics_with_ticker(warehouse).select(
        *TICKER_DATE_KEY, "instrument_id", "close", *METRIC_COLUMNS
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the requested candles into the existing layers and return the metrics."""
    warehouse = create_temp_warehouse(spark, folder, *_STORED_LAYERS)
    loads.incremental_load(
        warehouse, *read_tables(spark, folder, CANDLES, LOAD_REQUESTS)
    )
    metrics = with_is_new(
        marts.read_metrics_with_ticker(warehouse), read(spark, folder, INSTRUMENTS)
    )
    return metrics.select(
        *TICKER_DATE_KEY, "instrument_id", "is_new", "close", *METRIC_COLUMNS
    )


def load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per instrument and layer after a load recovers from two injected failures."""
    warehouse = create_temp_warehouse(spark, folder, *_STORED_LAYERS)
    fail_at = [loads.Step.STAGED_BARS, loads.Step.MARKET_METRICS]
    recovery.load_with_injected_failures(
        warehouse, *read_tables(spark, folder, CANDLES, LOAD_REQUESTS), fail_at
    )
    return recovery.count_rows_per_layer(warehouse.snapshot())


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing marts and return the schemas and row counts of all five tables."""
    warehouse = _create_seeded_warehouse(spark, folder, *_STORED_LAYERS)
    maintenance.create_tables(warehouse)
    return maintenance.describe_tables(warehouse.snapshot())


def drop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts before and after dropping the five warehouse tables. Load requests are preserved."""
    warehouse = _create_seeded_warehouse(spark, folder, *_STORED_LAYERS, LOAD_REQUESTS)

    def count_rows(alias: str) -> DataFrame:
        row_counts = maintenance.count_table_rows(
            warehouse.snapshot(), [*WAREHOUSE_TABLES, LOAD_REQUESTS]
        )
        return row_counts.withColumnRenamed("row_count", alias)

    counts_before = materialize(count_rows("rows_before"))
    maintenance.drop_tables(warehouse)
    return counts_before.join(count_rows("rows_after"), "table_name")


def table_sql(
    spark: SparkSession, folder: str, statement: str = YEARLY_TRADING_SUMMARY
) -> DataFrame:
    """Run ad hoc SQL on the staging tables. Defaults to a trading summary by exchange, currency and year."""
    return create_temp_warehouse(spark, folder, INSTRUMENTS, STAGED_BARS).sql(statement)


def _create_seeded_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    warehouse = create_temp_warehouse(spark, folder)
    maintenance.import_tables(
        warehouse, {table: read(spark, folder, table) for table in tables}
    )
    return warehouse
