"""Mart layer jobs. Both marts are always updated in the same transaction."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from barmart.operators import metrics, outlines, staged_quality, staging
from barmart.plans.outlines import catch_up_outline
from barmart.plans.reporting import Reports, publish
from barmart.plans.staging import sync_staging, quarantine_orphans
from barmart.runtime import broadcast_if_small, materialize, run_concurrently
from barmart.sources.warehouse import Snapshot, Transaction, Warehouse
from barmart.tables import INSTRUMENTS, MARKET_DATA, MARKET_METRICS, STAGED_BARS, Table

# Maps each mart to the transformation that builds it from staged bars.
MARTS = {MARKET_DATA: metrics.with_prev_close, MARKET_METRICS: metrics.with_metrics}


def write_mart(changes: Transaction, mart: Table) -> None:
    """Rebuild one mart from the staged bars of known instruments."""
    changes.drop(mart)
    changes.create(mart)
    if changes.folders(STAGED_BARS):
        bars = staging.filter_by_instruments(
            changes.read(STAGED_BARS), changes.read(INSTRUMENTS)
        )
        changes.replace(mart, MARTS[mart](bars))
    changes.notes[mart.name] = _get_upstream_state(changes)


def write_marts(changes: Transaction) -> None:
    """Rebuild both marts and update the period summary used by later partial refreshes."""
    writes = [partial(write_mart, changes, mart) for mart in MARTS]
    run_concurrently(
        changes.spark, [*writes, partial(catch_up_outline, changes, STAGED_BARS)]
    )


def rebuild_marts_if_stale(changes: Transaction) -> None:
    """Rebuild both marts if either is missing or out of date with the staging layer."""
    if any(
        mart not in changes
        or changes.notes.get(mart.name) != _get_upstream_state(changes)
        for mart in MARTS
    ):
        write_marts(changes)


def refresh_marts(changes: Transaction, changed_bars: DataFrame) -> DataFrame:
    """Recompute the rows that `changed_bars` may affect, merge them into both marts and return them.

    The marts must have been up to date before the change; `rebuild_marts_if_stale` ensures this. Earlier periods
    are read only as far back as the longest window needs; the period summary supplies the first and highest close.
    """
    summary = catch_up_outline(changes, STAGED_BARS)
    start_points = broadcast_if_small(
        outlines.find_recompute_points(summary, changed_bars, max(metrics.WINDOW_SIZES))
    )
    periods = changes.periods_of(
        start_points.selectExpr("explode(read_days) AS trade_date")
    )
    refreshed = materialize(
        metrics.compute_incremental_metrics(
            changes.read(STAGED_BARS, periods), start_points
        )
    )
    run_concurrently(
        changes.spark,
        [partial(changes.merge, mart, refreshed, to_end=True) for mart in MARTS],
    )
    changes.notes.update(
        dict.fromkeys((mart.name for mart in MARTS), _get_upstream_state(changes))
    )
    return refreshed


def build_mart_reports(snapshot: Snapshot) -> Reports:
    market_data, market_metrics = map(snapshot.read, MARTS)
    return {
        "report_mart_summary": staged_quality.summarize_marts(
            market_data, market_metrics
        ),
        "report_market_data_preview": staged_quality.preview(market_data).select(
            "trade_date", "close", "prev_close"
        ),
        "report_metrics_preview": staged_quality.preview(market_metrics),
    }


def run_mart_rebuild(warehouse: Warehouse) -> Reports:
    """Atomically rebuild both marts and quarantine orphaned bars, then publish the mart reports."""
    with warehouse.transaction() as changes:
        run_concurrently(
            changes.spark,
            [partial(write_marts, changes), partial(quarantine_orphans, changes)],
        )
    return publish(warehouse, build_mart_reports(changes))


def partial_refresh(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Sync staging with the raw table, then refresh and return only the mart rows that may have changed."""
    with warehouse.transaction() as changes:
        changes.create(INSTRUMENTS, STAGED_BARS)
        rebuild_marts_if_stale(changes)
        return refresh_marts(changes, sync_staging(changes, now))


def read_metrics_with_ticker(warehouse: Warehouse) -> DataFrame:
    """Read the metrics mart and add each instrument's ticker."""
    return staging.with_ticker(
        *map(warehouse.snapshot().read, (MARKET_METRICS, INSTRUMENTS))
    )


def _get_upstream_state(snapshot: Snapshot) -> dict:
    return snapshot.state_of(INSTRUMENTS, STAGED_BARS)
