"""Publish and export job reports. Most have a row per ticker or load, so they are stored as tables, not printed."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from barmart.runtime import run_concurrently
from barmart.sources.exports import write_exports
from barmart.sources.warehouse import Snapshot, Transaction, Warehouse
from barmart.tables import Table

Reports = dict[str, DataFrame]

log = logging.getLogger(__name__)


def overwrite_tables(
    changes: Transaction, table_data: Mapping[Table, DataFrame]
) -> None:
    """Overwrite the tables concurrently. They must not depend on each other."""
    run_concurrently(
        changes.spark,
        [partial(changes.replace, table, df) for table, df in table_data.items()],
    )


def write_results(changes: Transaction, results: Reports) -> None:
    """Write each result to a table of the same name, overwriting the previous version."""
    overwrite_tables(
        changes, {Table.like(name, df): df for name, df in results.items()}
    )
    log.info("Wrote %s", ", ".join(results))


def read_results(snapshot: Snapshot, names: Iterable[str]) -> Reports:
    tables_by_name = {table.name: table for table in snapshot.tables}
    return {name: snapshot.read(tables_by_name[name]) for name in names}


def publish(warehouse: Warehouse, results: Reports) -> Reports:
    """Atomically overwrite the result tables and read them back."""
    with warehouse.transaction() as changes:
        write_results(changes, results)
    return read_results(changes, results)


def publish_result(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Publish a single result and read it back."""
    return publish(warehouse, {name: df})[name]


def resolve_export_location(warehouse: Warehouse, location: str | None = None) -> str:
    return location or f"{warehouse.location}/exports"


def export(
    warehouse: Warehouse, results: Reports, location: str | None = None
) -> Reports:
    """Export each result in full to the fixed path `location/name` and read it back.

    If `location` is omitted, results go to the warehouse's `exports` directory and are also registered as
    warehouse tables, so they can be queried with SQL.
    """
    export_dir = resolve_export_location(warehouse, location)
    exported = write_exports(warehouse.spark, export_dir, results)
    if not location:
        with warehouse.transaction() as changes:
            for name, df in exported.items():
                changes.adopt(Table.like(name, df), f"{export_dir}/{name}")
    log.info("Exported %s to %s", ", ".join(results), export_dir)
    return exported
