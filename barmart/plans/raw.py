"""Raw layer jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators import loading, raw_quality
from barmart.plans.reporting import (
    Reports,
    publish,
    read_results,
    publish_result,
    write_results,
)
from barmart.runtime import materialize, run_concurrently
from barmart.sources.warehouse import Snapshot, Transaction, Warehouse
from barmart.tables import RAW_BARS, WAREHOUSE_TABLES

log = logging.getLogger(__name__)

_OUTCOMES = "report_load_outcomes"
_COUNTS = "report_load_counts"
_REJECTED_STATUSES = ("no_tickers", "rolled_back")


def apply_loads(
    changes: Transaction, candles: DataFrame, requests: loading.Requests
) -> None:
    """Create missing tables, upsert the accepted candles and record the outcome of each load.

    The candles are scanned twice: the key columns for the counts, then the requested rows for the upsert.
    Skewed tickers require a third scan.
    """
    changes.create(*WAREHOUSE_TABLES)
    counts = materialize(loading.count_landed_candles(candles, requests))
    audit_reports = loading.summarize_load_outcomes(
        counts, requests
    ), loading.summarize_fetch_counts(counts, requests)

    def upsert_accepted() -> None:
        accepted = loading.repartition_by_ticker(
            loading.filter_accepted(candles, requests, counts), counts
        )
        upsert(changes, loading.get_latest_candles(accepted))

    run_concurrently(
        changes.spark, [upsert_accepted, partial(record_loads, changes, *audit_reports)]
    )


def upsert(changes: Transaction, winners: DataFrame) -> None:
    if changes.folders(RAW_BARS):
        changes.merge(RAW_BARS, materialize(RAW_BARS.conform(winners)))
    else:
        changes.replace(RAW_BARS, winners)


def record_loads(changes: Transaction, outcomes: DataFrame, counts: DataFrame) -> None:
    """Write the two audit reports returned by `read_load_audit` and log the totals per status."""
    write_results(changes, {_OUTCOMES: outcomes, _COUNTS: counts})
    totals = (
        read_load_audit(changes)[_OUTCOMES]
        .groupBy("status")
        .agg(F.count("*"), F.sum("affected_rows"))
    )
    for status, load_count, row_count in sorted(totals.collect()):
        level = logging.WARNING if status in _REJECTED_STATUSES else logging.INFO
        log.log(level, "%s: %d loads, %d rows upserted", status, load_count, row_count)


def read_load_audit(snapshot: Snapshot) -> Reports:
    """Read the last run's load outcomes and candle counts per requested ticker."""
    return read_results(snapshot, [_OUTCOMES, _COUNTS])


def build_raw_reports(snapshot: Snapshot) -> Reports:
    return {
        "report_raw_coverage": raw_quality.compute_coverage(
            snapshot.read(RAW_BARS)
        ).orderBy("ticker")
    }


def run_raw_load(
    warehouse: Warehouse, candles: DataFrame, requests: loading.Requests
) -> Reports:
    """Apply the requested loads to the raw table. A failed or empty run leaves its rows unchanged."""
    with warehouse.transaction() as changes:
        apply_loads(changes, candles, requests)
    return read_load_audit(changes) | publish(warehouse, build_raw_reports(changes))


def upsert_batch(warehouse: Warehouse, candles: DataFrame) -> DataFrame:
    """Upsert the latest candle per valid key, ignoring load requests, and return each with its upsert action."""
    with warehouse.transaction() as changes:
        changes.create(RAW_BARS)
        batch = loading.filter_valid_keys(candles)
        existing_bars = changes.read(RAW_BARS, changes.periods_of(batch))
        upserts = materialize(
            loading.with_upsert_action(loading.get_latest_candles(batch), existing_bars)
        )
        changes.merge(RAW_BARS, upserts)
    return upserts


def store_combined_batch(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the bars from all feeds to `landed_bars` and return them. Skip the write if there are none."""
    batch = loading.combine_feeds(feeds)
    if all(
        loading.combine_feeds({name: feed}).isEmpty() for name, feed in feeds.items()
    ):
        log.warning("No feed delivered a datable candle; nothing was written")
        return batch
    return publish_result(warehouse, "landed_bars", batch)


def raw_checks(warehouse: Warehouse) -> DataFrame:
    """Run read-only data quality checks on the raw table. Issues are reported without failing the job."""
    return raw_quality.build_audit_report(warehouse.read(RAW_BARS))


def quarantine_suspect_bars(warehouse: Warehouse) -> Reports:
    """Split the raw bars into `raw_bars_clean` and `raw_bars_quarantine` without modifying the raw table."""
    valid_bars, invalid_bars = raw_quality.split_valid_invalid(warehouse.read(RAW_BARS))
    return publish(
        warehouse, {"raw_bars_clean": valid_bars, "raw_bars_quarantine": invalid_bars}
    )
