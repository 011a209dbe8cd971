"""Test load recovery with fault injection, then reconcile the warehouse layers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.plans.loads import Step, incremental_load
from barmart.plans.reporting import Reports
from barmart.sources.warehouse import Snapshot, Warehouse
from barmart.tables import (
    INSTRUMENTS,
    MARKET_DATA,
    MARKET_METRICS,
    RAW_BARS,
    STAGED_BARS,
)

log = logging.getLogger(__name__)


class InjectedFailure(Exception):
    """Raised to simulate a failure during a load."""


def stop_at(stop: Step, step: Step) -> None:
    if step == stop:
        raise InjectedFailure(step)


def load_with_injected_failures(
    warehouse: Warehouse,
    candles: DataFrame,
    requests: DataFrame,
    failure_steps: Iterable[Step],
) -> Reports:
    """Run an incremental load, failing before each of `failure_steps` in turn, then resume it to completion.

    Each attempt reopens the warehouse, so it sees only what earlier attempts committed.
    """
    run_id = uuid.uuid4().hex

    def attempt_load(**hooks) -> Reports:
        reopened = Warehouse(warehouse.spark, warehouse.location)
        return incremental_load(reopened, candles, requests, run_id=run_id, **hooks)

    for failure_step in failure_steps:
        try:
            attempt_load(before_step=partial(stop_at, failure_step))
        except InjectedFailure:
            log.info("Stopped before writing %s", failure_step)
    return attempt_load()


def count_rows_per_layer(snapshot: Snapshot) -> DataFrame:
    """Return each instrument's row count per layer, latest metrics date and close, and total volume."""
    row_count = F.count("*")
    raw_counts = (
        snapshot.read(RAW_BARS).groupBy("ticker").agg(row_count.alias("raw_rows"))
    )
    aggs_by_table = {
        STAGED_BARS: [
            row_count.alias("staged_rows"),
            F.sum("volume").alias("total_volume"),
        ],
        MARKET_DATA: [row_count.alias("data_rows")],
        MARKET_METRICS: [
            row_count.alias("metrics_rows"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close", "trade_date").alias("last_close"),
        ],
    }
    summary = snapshot.read(INSTRUMENTS).join(raw_counts, "ticker", "left")
    for table, aggs in aggs_by_table.items():
        instrument_stats = snapshot.read(table).groupBy("instrument_id").agg(*aggs)
        summary = summary.join(instrument_stats, "instrument_id", "left")
    count_columns = ["raw_rows", "staged_rows", "data_rows", "metrics_rows"]
    return summary.fillna(0, count_columns).select(
        "ticker", *count_columns, "last_date", "last_close", "total_volume"
    )
