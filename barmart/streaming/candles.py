"""Streaming jobs over candles in the landing zone."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barmart.functions.dates import truncate_to_utc_hour
from barmart.functions.tickers import is_non_blank
from barmart.functions.values import bar_quality_rules
from barmart.operators import loading
from barmart.plans.staging import register_instruments
from barmart.runtime import broadcast_if_small, materialize, run_concurrently
from barmart.sources.warehouse import Transaction, Warehouse
from barmart.streaming import sinks
from barmart.tables import CANDLES, INSTRUMENTS, RAW_BARS, TICKER_DATE_KEY, Table

REJECTED_CANDLES = Table(
    "candles_quarantine", {**CANDLES.columns, "problem": "string"}, key=("candle_id",)
)
STREAMED_IDS = Table(
    "streamed_candle_ids",
    {
        "ticker": "string",
        "trade_date": "date",
        "ingested_at": "timestamp",
        "candle_id": "bigint",
    },
    key=TICKER_DATE_KEY,
)
TICKER_ACTIVITY = Table(
    "ticker_activity",
    {
        "ticker": "string",
        "first_fetched_at": "timestamp",
        "last_fetched_at": "timestamp",
    },
    key=("ticker",),
)
_FEED_COUNTS = (
    "deliveries",
    "no_ticker",
    "bad_date",
    "missing_value",
    "bad_high_low",
    "bad_volume",
)
FEED_QUALITY = Table(
    "feed_quality_hourly",
    {"hour_start": "timestamp", **dict.fromkeys(_FEED_COUNTS, "bigint")},
    key=("hour_start",),
)


def deduplicate(
    candles: DataFrame,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each `candle_id` to a Parquet directory. State holds only ids.

    Streaming deduplication has no map-side combine, so duplicates within each Arrow batch are dropped
    first. Otherwise every copy of a heavily duplicated candle would be shuffled to one task, causing skew.
    """
    deduplicated = candles.mapInArrow(
        _deduplicate_batches, candles.schema
    ).dropDuplicates(["candle_id"])
    return sinks.start(
        deduplicated.writeStream.format("parquet").option("path", output_path),
        checkpoint_path,
        interval,
    )


def upsert_raw(
    candles: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert candles into the raw table without letting late data overwrite a newer row.

    Timestamp ties go to the higher candle id, which the raw table does not store. The selected ids are tracked
    in `streamed_candle_ids`, partitioned like the raw table, so the query is stateless. Candles without a
    ticker or date are written to `candles_quarantine`.
    """

    def upsert(txn: Transaction, batch: DataFrame) -> None:
        key_cols = list(TICKER_DATE_KEY)
        priority = F.struct("ingested_at", "candle_id")
        updates = materialize(
            loading.get_latest_candles(loading.filter_valid_keys(batch))
        )
        if txn.folders(STREAMED_IDS):
            existing = txn.read(STREAMED_IDS, txn.periods_of(updates))
            matched = existing.join(
                broadcast_if_small(updates.select(key_cols)), key_cols, "left_semi"
            )
            candidates = updates.join(
                matched.select(*key_cols, priority.alias("rival")), key_cols, "left"
            )
            updates = materialize(
                candidates.filter(F.isnull("rival") | (priority > F.col("rival")))
            )
        merges = [
            partial(txn.merge, RAW_BARS, updates, latest="ingested_at"),
            partial(txn.merge, STREAMED_IDS, updates),
        ]
        run_concurrently(txn.spark, merges)

    def quarantine(txn: Transaction, batch: DataFrame) -> None:
        flagged = loading.with_trade_date(batch).withColumn(
            "problem", loading.key_rejection_reason()
        )
        txn.merge(REJECTED_CANDLES, flagged.filter(F.isnotnull("problem")).distinct())

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        run_concurrently(
            txn.spark, [partial(step, txn, batch) for step in (upsert, quarantine)]
        )

    tables = [RAW_BARS, STREAMED_IDS, REJECTED_CANDLES]
    return sinks.apply_batches(
        candles, warehouse, "raw_upsert", tables, process_batch, interval
    )


def register_tickers(
    candles: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Register new tickers as instruments and track their first and last fetch times in `ticker_activity`."""
    activity = (
        candles.filter(is_non_blank())
        .groupBy("ticker")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        steps = [
            partial(register_instruments, txn, updates),
            partial(txn.merge, TICKER_ACTIVITY, updates),
        ]
        run_concurrently(txn.spark, steps)

    tables = [INSTRUMENTS, TICKER_ACTIVITY]
    return sinks.apply_batches(
        activity, warehouse, "instrument_registry", tables, process_batch, interval
    )


def monitor_feed(
    candles: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of received records and data quality violations per UTC hour in `feed_quality_hourly`."""
    rules = bar_quality_rules()
    hourly_counts = (
        loading.with_trade_date(candles)
        .groupBy(truncate_to_utc_hour("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(rules["blank_ticker"]).alias("no_ticker"),
            F.count_if(F.isnull("trade_date")).alias("bad_date"),
            F.count_if(rules["null_value"]).alias("missing_value"),
            F.count_if(rules["bad_high_low"]).alias("bad_high_low"),
            F.count_if(rules["bad_volume"]).alias("bad_volume"),
        )
    )
    return sinks.merge_batches(hourly_counts, warehouse, FEED_QUALITY, interval)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["candle_id"], return_index=True)
        yield batch.take(first_indices)
