"""Staging layer jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from barmart.operators import constraints, staged_quality, staging
from barmart.plans.reporting import Reports, publish
from barmart.runtime import materialize, run_concurrently
from barmart.sources.warehouse import Snapshot, Transaction, Warehouse
from barmart.tables import INSTRUMENTS, ORPHAN_BARS, RAW_BARS, STAGED_BARS


def register_instruments(
    changes: Transaction, rows: DataFrame, now: datetime | None = None
) -> None:
    """Insert an instrument for each new ticker in `rows`. Existing instruments are never updated.

    New ids also start above those of orphaned bars; otherwise a new instrument could inherit those bars.
    """
    changes.create(INSTRUMENTS)
    instruments = changes.read(INSTRUMENTS)
    new_tickers = materialize(staging.find_new_tickers(rows, instruments))
    if new_tickers.isEmpty():
        return
    tables_with_ids = [
        table for table in (INSTRUMENTS, STAGED_BARS, ORPHAN_BARS) if table in changes
    ]
    used_ids = reduce(
        DataFrame.union,
        (changes.read(table).select("instrument_id") for table in tables_with_ids),
    )
    inserts = staging.build_instruments(
        new_tickers, staging.get_max_instrument_id(used_ids), now or datetime.now(UTC)
    )
    changes.replace(INSTRUMENTS, instruments.unionByName(inserts))


def quarantine_orphans(
    changes: Transaction, periods: Collection[str] | None = None
) -> DataFrame:
    """Copy staged bars with no matching instrument into `stg_bars_quarantine` and return them."""
    orphans = materialize(
        constraints.find_orphans(
            changes.read(STAGED_BARS, periods), changes.read(INSTRUMENTS)
        )
    )
    changes.create(ORPHAN_BARS)
    changes.merge(ORPHAN_BARS, orphans)
    return orphans


def stage_bars(
    changes: Transaction, periods: Collection[str] | None = None
) -> DataFrame:
    """Move orphans to quarantine and upsert the deduplicated raw bars. Return the new and changed bars.

    Only changed rows are merged, so unchanged partitions are not rewritten and a rerun writes nothing.
    """
    changes.create(STAGED_BARS)
    raw = changes.read(RAW_BARS, periods)
    staged = changes.read(STAGED_BARS, periods)
    pending_bars = staging.find_changed_bars(raw, changes.read(INSTRUMENTS), staged)
    changed_bars, orphans = run_concurrently(
        changes.spark,
        [
            partial(materialize, pending_bars),
            partial(quarantine_orphans, changes, periods),
        ],
    )
    changes.merge(STAGED_BARS, changed_bars, delete=orphans)
    return changed_bars


def sync_instruments(changes: Transaction, now: datetime | None = None) -> None:
    """Register new tickers from the raw partitions that have not been staged yet."""
    changes.create(RAW_BARS, INSTRUMENTS, STAGED_BARS)
    periods = _get_unstaged_periods(changes)
    register_instruments(changes, changes.read(RAW_BARS, periods), now)
    if periods is not None:
        changes.notes[STAGED_BARS.name].update(changes.state_of(INSTRUMENTS))


def catch_up_bars(changes: Transaction) -> DataFrame:
    """Stage the pending partitions and return the new and changed bars. Call after `sync_instruments`."""
    changed_bars = stage_bars(changes, _get_unstaged_periods(changes))
    mark_staging_synced(changes)
    return changed_bars


def sync_staging(changes: Transaction, now: datetime | None = None) -> DataFrame:
    """Sync instruments and staged bars with the raw table. Return the new and changed bars.

    Partitions not written in either layer since the last sync are still consistent, so they are not read.
    """
    sync_instruments(changes, now)
    return catch_up_bars(changes)


def mark_staging_synced(changes: Transaction) -> None:
    changes.notes[STAGED_BARS.name] = changes.state_of(
        RAW_BARS, INSTRUMENTS, STAGED_BARS
    )


def build_staging_reports(snapshot: Snapshot) -> Reports:
    """Build the staging reports. Scan for duplicates only if key uniqueness was not validated on write."""
    instruments, bars = map(snapshot.read, (INSTRUMENTS, STAGED_BARS))
    unvalidated_bars = bars.limit(0) if snapshot.is_checked(STAGED_BARS) else bars
    return {
        "report_instruments": staging.list_instruments(instruments),
        "report_staging_profile": staged_quality.profile_bars(bars, instruments),
        "report_staging_duplicates": staged_quality.duplicates(
            unvalidated_bars, instruments
        ),
    }


def run_instrument_insert(
    warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Register new tickers from the raw table. Return all instruments with an `is_new` flag, sorted by ticker."""
    with warehouse.transaction() as changes:
        changes.create(INSTRUMENTS)
        existing_instruments = changes.read(INSTRUMENTS)
        register_instruments(changes, changes.read(RAW_BARS), now)
    return staging.with_is_new(changes.read(INSTRUMENTS), existing_instruments).orderBy(
        "ticker"
    )


def run_staging_load(warehouse: Warehouse, now: datetime | None = None) -> Reports:
    """Sync instruments and staged bars with the raw table, then publish the staging reports."""
    with warehouse.transaction() as changes:
        sync_staging(changes, now)
    return publish(warehouse, build_staging_reports(changes))


def _get_unstaged_periods(snapshot: Snapshot) -> set[str] | None:
    return snapshot.periods_changed_since(snapshot.notes.get(STAGED_BARS.name))
