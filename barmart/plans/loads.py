"""End-to-end loads, from landed candles through to the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from barmart.operators.loading import Requests
from barmart.operators.staging import with_instrument_id
from barmart.plans import staging
from barmart.plans.marts import build_mart_reports, write_mart, write_marts
from barmart.plans.outlines import catch_up_outline
from barmart.plans.raw import apply_loads, read_load_audit, build_raw_reports
from barmart.plans.reporting import Reports, publish
from barmart.runtime import run_concurrently
from barmart.sources.warehouse import Transaction, Warehouse
from barmart.tables import (
    INSTRUMENTS,
    MARKET_DATA,
    MARKET_METRICS,
    RAW_BARS,
    STAGED_BARS,
    WAREHOUSE_TABLES,
)

log = logging.getLogger(__name__)


class Step(StrEnum):
    RAW = "raw bars"
    INSTRUMENTS = "instruments"
    STAGED_BARS = "staged bars"
    MARKET_DATA = "market data mart"
    MARKET_METRICS = "metrics mart"


# Incremental load steps, grouped into stages that each commit in one transaction.
_STAGES = (
    [Step.RAW],
    [Step.INSTRUMENTS],
    [Step.STAGED_BARS],
    [Step.MARKET_DATA, Step.MARKET_METRICS],
)
_PROGRESS_KEY = "load_progress"


def full_rebuild(
    warehouse: Warehouse,
    candles: DataFrame,
    requests: Requests,
    now: datetime | None = None,
) -> Reports:
    """Drop all five tables and rebuild them from the requested candles.

    Runs in a single transaction: any failure aborts it and leaves the existing warehouse intact. Streams
    restart from the beginning after a rebuild.
    """
    with warehouse.transaction() as changes:
        # Instrument ids are reassigned, so any table that kept the old ids would reference the wrong instruments.
        dependent_tables = (
            table for table in changes.tables if "instrument_id" in table.columns
        )
        changes.reset(*dependent_tables, *reversed(WAREHOUSE_TABLES))
        apply_loads(changes, candles, requests)
        staging.register_instruments(changes, changes.read(RAW_BARS), now)
        bars = with_instrument_id(changes.read(RAW_BARS), changes.read(INSTRUMENTS))
        changes.replace(STAGED_BARS, bars.repartition("instrument_id"))
        staging.mark_staging_synced(changes)
        write_marts(changes)
    return _publish_load_reports(warehouse)


def incremental_load(
    warehouse: Warehouse,
    candles: DataFrame,
    requests: Requests,
    now: datetime | None = None,
    run_id: str | None = None,
    before_step: Callable[[Step], None] = lambda step: log.info("Writing %s", step),
) -> Reports:
    """Upsert the requested candles, preserving existing history and ids, and recompute both marts.

    Each stage is idempotent and commits on completion, so an interrupted load can safely be rerun.
    Reusing a `run_id` skips the stages already committed; use a new id for new input.
    """
    handlers: dict[Step, Callable[[Transaction], object]] = {
        Step.RAW: lambda changes: apply_loads(changes, candles, requests),
        Step.INSTRUMENTS: lambda changes: staging.sync_instruments(changes, now),
        Step.STAGED_BARS: staging.catch_up_bars,
        Step.MARKET_DATA: lambda changes: write_mart(changes, MARKET_DATA),
        Step.MARKET_METRICS: lambda changes: write_mart(changes, MARKET_METRICS),
    }

    def run_step(changes: Transaction, step: Step) -> None:
        before_step(step)
        handlers[step](changes)

    progress = warehouse.snapshot().notes.get(_PROGRESS_KEY, {})
    completed_stages = (
        progress["stages"] if run_id and progress.get("run_id") == run_id else 0
    )
    for stage_number, stage in enumerate(
        _STAGES[completed_stages:], start=completed_stages + 1
    ):
        with warehouse.transaction() as changes:
            steps = [partial(run_step, changes, step) for step in stage]
            if Step.MARKET_METRICS in stage:
                steps.append(partial(catch_up_outline, changes, STAGED_BARS))
            run_concurrently(warehouse.spark, steps)
            changes.notes[_PROGRESS_KEY] = {"run_id": run_id, "stages": stage_number}
    return _publish_load_reports(warehouse)


def _publish_load_reports(warehouse: Warehouse) -> Reports:
    snapshot = warehouse.snapshot()
    validations = (
        build_raw_reports(snapshot)
        | staging.build_staging_reports(snapshot)
        | build_mart_reports(snapshot)
    )
    return read_load_audit(snapshot) | publish(warehouse, validations)
