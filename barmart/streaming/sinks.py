"""Helpers for starting checkpointed, resumable streaming queries that write to a warehouse or directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barmart.runtime import materialize
from barmart.sources.warehouse import ConcurrentWriteError, Transaction, Warehouse
from barmart.tables import WAREHOUSE_TABLES, Table

# Readers of a table may lag this many micro-batches behind before their snapshot's files are deleted.
RETAINED_VERSIONS = 10


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` (e.g. "5 minutes"). If None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def apply_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    tables: Sequence[Table],
    process_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Create any missing `tables`, then process each micro-batch of new or updated rows in one transaction.

    Spark may replay the last batch after a restart, so `process_batch` must be idempotent, as a merge is.
    The checkpoint is stored in the warehouse under `name`. A warehouse rebuild or drop terminates a running
    stream; on its next start, the stream truncates its own tables and reprocesses its input from the beginning.
    """

    def on_batch(batch: DataFrame, _: int) -> None:
        with warehouse.transaction() as txn:
            if txn.generation != setup_txn.generation:
                raise ConcurrentWriteError(
                    f"{warehouse.location} was reset; start the stream {name} again"
                )
            process_batch(txn, materialize(batch))
        warehouse.purge(RETAINED_VERSIONS)

    with warehouse.transaction() as setup_txn:
        checkpoint_dir = f"streams/{name}-{setup_txn.generation}"
        if checkpoint_dir not in setup_txn.notes:
            setup_txn.drop(
                *(table for table in tables if table not in WAREHOUSE_TABLES)
            )
            setup_txn.notes[checkpoint_dir] = "started"
        setup_txn.create(*tables)
    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    return start(writer, f"{warehouse.location}/{checkpoint_dir}", interval)


def merge_batches(
    stream: DataFrame, warehouse: Warehouse, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table`. The aggregation must be grouped by the table's key."""

    def upsert_batch(txn: Transaction, updates: DataFrame) -> None:
        txn.merge(table, updates)

    return apply_batches(stream, warehouse, table.name, [table], upsert_batch, interval)
