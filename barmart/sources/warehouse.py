"""Parquet tables under one location, with atomic multi-table transactions.

Spark cannot overwrite a table that it is reading, nor two tables atomically. So every write goes to a new
directory under `data/`, and a small versioned manifest under `manifests/` lists the current directories of every
table. Writing the next manifest commits a change. Only one writer is supported at a time; readers need no lock.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmart.operators import constraints
from barmart.runtime import (
    PARQUET_OPTIONS,
    broadcast_if_small,
    fits_broadcast,
    size_aggregates,
)
from barmart.sources.files import Folder
from barmart.tables import Table

PERIODS = ("year", "quarter", "month", "week")

_PARTITION_COL = "period_start"
# Partition name used in the manifest for an unpartitioned table.
_UNPARTITIONED = "all"
# A merge keeps the highest-priority row for each key. Tombstones take priority over all other rows.
_MERGE_PRIORITY_COL = "merge_standing"
_TOMBSTONE_PRIORITY = 2**63 - 1
# Date range rows hold only a key and dates, so their broadcast row limit is higher than the default.
_MAX_BROADCAST_RANGES = 2_000_000
# Temp views are shared across a session's threads, so only one snapshot may register them at a time.
_VIEW_NAME_LOCK = threading.Lock()


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. None of this transaction's changes were committed."""


class Snapshot:
    """A view of all tables at one manifest version, isolated from later commits."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self._folder = folder
        self._manifest = manifest

    def __contains__(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    @property
    def tables(self) -> list[Table]:
        """The stored tables with their schemas."""
        return [
            Table(name, entry["columns"])
            for name, entry in sorted(self._manifest["tables"].items())
        ]

    @property
    def notes(self) -> dict:
        """Small metadata values that jobs commit along with their tables, such as their progress."""
        return self._manifest["notes"]

    @property
    def generation(self) -> int:
        """The number of warehouse resets. Instrument ids and stream checkpoints are valid within one generation."""
        return self._manifest.get("generation", 0)

    def is_checked(self, table: Table) -> bool:
        """Return whether all rows passed constraint validation. Adopted and imported data is not validated."""
        return self._manifest["tables"][table.name].get("checked", False)

    def period(self) -> Column:
        """Return an expression for the name of the partition that contains a row's trade date."""
        return (
            self._period_start().cast("string")
            if self._manifest["period"]
            else F.lit(_UNPARTITIONED)
        )

    def periods_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions covering the trade dates in `rows`, or None if the warehouse is unpartitioned."""
        if not self._manifest["period"]:
            return None
        period_starts = rows.select(
            self._period_start().alias(_PARTITION_COL)
        ).distinct()
        return {
            row[0]
            for row in period_starts.select(
                F.col(_PARTITION_COL).cast("string")
            ).collect()
        }

    def state_of(self, *tables: Table) -> dict:
        """Return the tables' partition paths, which identify their current contents and can be stored in `notes`."""
        return {table.name: dict(self._parts(table)) for table in tables}

    def periods_changed_since(self, state: dict | None) -> set[str] | None:
        """Return the partitions changed since `state_of` returned `state`, or None if any may have changed."""
        if state is None:
            return None
        current = self._manifest["tables"]
        changed = {
            part
            for name in state
            for part, _ in state[name].items() ^ current[name]["parts"].items()
        }
        return None if _UNPARTITIONED in changed else changed

    def folders(
        self, table: Table, periods: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's Parquet directories, optionally pruned to those that may contain `periods`."""
        return [
            self._folder.resolve(path)
            for part, path in self._parts(table).items()
            if _overlaps(part, periods)
        ]

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given periods."""
        rows = self._scan(table, self.folders(table, periods))
        if periods is None or _UNPARTITIONED not in self._parts(table):
            return rows
        return rows.filter(self._period_start().cast("string").isin(list(periods)))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the stored tables. Their temp views exist only during query analysis."""
        tables = self.tables
        with _VIEW_NAME_LOCK:
            try:
                for table in tables:
                    self.read(table).createOrReplaceTempView(table.name)
                return self.spark.sql(query)
            finally:
                for table in tables:
                    self.spark.catalog.dropTempView(table.name)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(table.ddl).parquet(*paths)
        null_cols = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def _period_start(self) -> Column:
        return F.trunc("trade_date", self._manifest["period"])

    def _parts(self, table: Table) -> dict[str, str]:
        if table not in self:
            raise TableNotFoundError(
                f"{table.name} does not exist in {self._folder.location}"
            )
        return self._manifest["tables"][table.name]["parts"]


class Transaction(Snapshot):
    """Pending changes, visible only to this transaction until commit. Every write enforces table constraints."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        super().__init__(spark, folder, manifest)
        self.written: list[str] = []

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not exist."""
        for table in tables:
            if table not in self:
                self._set(table, {})

    def adopt(self, table: Table, location: str) -> None:
        """Register existing Parquet files as the table, in place and without validation. They are never modified."""
        self._set(
            table,
            {_UNPARTITIONED: Folder(self.spark, location).location},
            checked=False,
        )

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist."""
        for table in tables:
            self._manifest["tables"].pop(table.name, None)

    def reset(self, *tables: Table) -> None:
        """Drop the tables, clear all job progress, and start a new generation."""
        if any(table in self for table in tables):
            self.drop(*tables)
            self.notes.clear()
            self._manifest["generation"] = self.generation + 1

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._set(table, self._write(table, self._guarded(table, table.conform(rows))))

    def insert(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a keyed table. The whole insert fails if any row violates a constraint."""
        existing = self.read(table, self.periods_of(rows) if table.is_daily else None)
        constraints.validate_insert(table, rows, existing, self._parents(table))
        self.merge(table, rows)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        delete: DataFrame | None = None,
        latest: str | None = None,
        to_end: bool = False,
    ) -> None:
        """Upsert `rows` by primary key and delete the keys in `delete`.

        If `latest` names a timestamp column, an existing row is kept when it is newer than the incoming one. Only
        partitions containing an affected key are rewritten. If the keys can be broadcast, the other rows in those
        partitions are copied without a shuffle. A larger daily merge without `latest` shuffles only keys. The input
        is read several times, so materialize it if it is expensive to compute.

        With `to_end`, the caller guarantees that `rows` covers each of its time series from some date through the
        end. One cutoff date per series then determines which existing rows to keep, regardless of the key count.
        """
        rows = table.conform(rows)
        priority = 2 * F.unix_micros(latest) if latest else F.lit(0)
        incoming = rows.withColumn(_MERGE_PRIORITY_COL, priority + 1)
        if delete is not None:
            tombstones = delete.select(
                *table.key, F.lit(_TOMBSTONE_PRIORITY).alias(_MERGE_PRIORITY_COL)
            )
            incoming = incoming.unionByName(tombstones, allowMissingColumns=True)
        incoming_keys = incoming.select(*table.key)
        key_cols = list(table.key)
        period = self._period_start() if self._layout(table) else F.lit(_UNPARTITIONED)
        sizes = incoming_keys.groupBy(period.alias("period")).agg(
            *size_aggregates(incoming_keys)
        )
        sizes = sizes.withColumn("period", F.col("period").cast("string")).collect()
        if not sizes:
            return

        periods = {size.period for size in sizes}
        can_broadcast = fits_broadcast(
            sum(size.rows for size in sizes), sum(size.text_bytes for size in sizes)
        )
        unaffected_parts = {
            part: path
            for part, path in self._parts(table).items()
            if not _overlaps(part, periods)
        }
        affected_paths = self.folders(table, periods)
        existing = self._scan(table, affected_paths)
        passthrough = None
        can_pass_through = (
            affected_paths and self.is_checked(table) and not table.unique
        )
        if can_pass_through and can_broadcast:
            passthrough = existing.join(
                F.broadcast(incoming_keys), key_cols, "left_anti"
            )
            existing = (
                existing.join(F.broadcast(incoming_keys), key_cols, "left_semi")
                if latest
                else existing.limit(0)
            )
        elif can_pass_through and to_end and not latest and delete is None:
            passthrough = _get_preceding_rows(table, existing, rows)
            existing = existing.limit(0)
        existing = existing.withColumn(_MERGE_PRIORITY_COL, priority)
        candidates = existing.unionByName(incoming)
        if can_broadcast or latest or table.unique or not table.is_daily:
            merged = self._guarded(
                table,
                _flag_rows_to_drop(table, candidates)
                .filter("NOT goes")
                .select(*table.columns),
            )
        else:
            may_conflict = (
                affected_paths and passthrough is None
            ) or delete is not None
            retained = (
                _drop_superseded_rows(table, candidates) if may_conflict else incoming
            )
            validation_input = retained.select(
                *table.required, _MERGE_PRIORITY_COL
            ).repartition(*table.history_key)
            # No priority is negative here, so this adds no rows, but filtering on the last column validates every key.
            checks = self._guarded(table, validation_input).filter(
                F.col(_MERGE_PRIORITY_COL) < 0
            )
            merged = retained.unionByName(checks, allowMissingColumns=True).select(
                *table.columns
            )
        self._set(table, unaffected_parts | self._write(table, merged, passthrough))

    def _write(
        self, table: Table, rows: DataFrame, prevalidated: DataFrame | None = None
    ) -> dict[str, str]:
        """Write rows with attached constraint checks to a new directory, and return each partition's path."""
        path = f"data/{table.name}-{uuid.uuid4().hex}"
        partition_cols = self._layout(table)
        self.written.append(path)
        output = self._arranged(table, rows)
        if prevalidated is not None:
            output = output.unionByName(self._laid_out(table, prevalidated))
        with constraints.raising_violations():
            output.write.options(**PARQUET_OPTIONS).parquet(
                self._folder.resolve(path), partitionBy=partition_cols or None
            )
        return (
            _list_partition_dirs(self._folder, path)
            if partition_cols
            else {_UNPARTITIONED: path}
        )

    def _guarded(self, table: Table, rows: DataFrame) -> DataFrame:
        return constraints.guarded(table, rows, self._parents(table))

    def _arranged(self, table: Table, rows: DataFrame) -> DataFrame:
        """Distribute and sort the rows for writing.

        Yearly partitions are few, so each task writes its own file to each. With shorter periods that would create
        hundreds of small files, so the rows are rebalanced by period first. Spark splits oversized partitions.
        """
        rows = self._laid_out(table, rows)
        partition_cols = self._layout(table)
        if not partition_cols:
            return rows
        if self._manifest["period"] != "year":
            rows = rows.hint("rebalance", *partition_cols)
        return rows.sortWithinPartitions(*partition_cols, *table.key)

    def _layout(self, table: Table) -> list[str]:
        return [_PARTITION_COL] if table.is_daily and self._manifest["period"] else []

    def _laid_out(self, table: Table, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_PARTITION_COL, self._period_start())
            if self._layout(table)
            else rows
        )

    def _parents(self, table: Table) -> DataFrame | None:
        return self.read(table.parent) if table.parent else None

    def _set(
        self, table: Table, partition_paths: dict[str, str], checked: bool = True
    ) -> None:
        entry = {
            "columns": dict(table.columns),
            "parts": partition_paths,
            "checked": checked and bool(table.key),
        }
        self._manifest["tables"][table.name] = entry


class Warehouse:
    """A set of tables stored under `location`, on any file system that Spark can write to.

    Daily tables are partitioned by `period`, so a merge rewrites only the affected partitions. Shorter
    periods make daily loads cheaper and files smaller; None disables partitioning and suits a small warehouse.
    An existing warehouse keeps the period that it was created with.
    """

    def __init__(self, spark: SparkSession, location: str, period: str | None = "year"):
        if period not in (None, *PERIODS):
            raise ValueError(f"period must be None or one of {', '.join(PERIODS)}")
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._initial_period = period
        filenames = self._folder.names_in("manifests")
        self._version = max(
            (int(name[:-5]) for name in filenames if name.endswith(".json")), default=0
        )
        self._own_folders: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(
            self.spark, self._folder, self._manifest(self._latest_version())
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def sql(self, query: str) -> DataFrame:
        return self.snapshot().sql(query)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically. If the block raises, roll back by deleting the files it wrote."""
        version = self._latest_version()
        base_manifest = self._manifest(version)
        new_manifest = copy.deepcopy(base_manifest)
        txn = Transaction(self.spark, self._folder, new_manifest)
        try:
            yield txn
        except Exception:
            for path in txn.written:
                self._folder.remove(path)
            raise
        self._own_folders.update(txn.written)
        if new_manifest != base_manifest:
            self._publish(version + 1, new_manifest)

    def purge(self, keep_versions: int = 1) -> None:
        """Delete directories written by this instance that the last `keep_versions` versions do not reference."""
        for path in self._unused_among(self._own_folders, keep_versions):
            self._folder.remove(path)
            self._own_folders.discard(path)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories that the last `keep_versions` versions do not reference, for retention cleanup.

        Call this only while no job is writing: an uncommitted transaction's directories are also unreferenced.
        """
        data_dirs = [f"data/{name}" for name in self._folder.names_in("data")]
        return [
            self._folder.resolve(path)
            for path in self._unused_among(data_dirs, keep_versions)
        ]

    def _unused_among(
        self, data_dirs: Collection[str], keep_versions: int
    ) -> list[str]:
        """Return fully unreferenced directories, plus the unreferenced partitions of the remaining ones."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        latest = self._latest_version()
        referenced = {
            path
            for version in range(max(1, latest - keep_versions + 1), latest + 1)
            for entry in self._manifest(version)["tables"].values()
            for path in entry["parts"].values()
        }
        unreferenced = []
        for data_dir in set(data_dirs) - referenced:
            partition_dirs = set(_list_partition_dirs(self._folder, data_dir).values())
            unreferenced += (
                partition_dirs - referenced
                if partition_dirs & referenced
                else [data_dir]
            )
        return sorted(unreferenced)

    def _latest_version(self) -> int:
        version = self._version
        while self._folder.exists(_manifest_path(version + 1)):
            version += 1
        self._version = version
        return version

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"period": self._initial_period, "tables": {}, "notes": {}}
        return json.loads(self._folder.read_text(_manifest_path(version)))

    def _publish(self, version: int, manifest: dict) -> None:
        temp_path = f"manifests/{uuid.uuid4().hex}.draft"
        self._folder.create_text(temp_path, json.dumps(manifest, indent=1))
        if not self._folder.rename(temp_path, _manifest_path(version)):
            self._folder.remove(temp_path)
            raise ConcurrentWriteError(
                f"Version {version} of {self.location} was published by another writer"
            )


def _get_preceding_rows(
    table: Table, existing: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the existing rows dated before all incoming `rows` of the same time series."""
    cutoffs = rows.groupBy(*table.history_key).agg(
        F.min("trade_date").alias("replaced_from")
    )
    with_cutoff = existing.join(
        broadcast_if_small(cutoffs, _MAX_BROADCAST_RANGES), table.history_key, "left"
    )
    return with_cutoff.filter(
        "replaced_from IS NULL OR trade_date < replaced_from"
    ).select(*table.columns)


def _drop_superseded_rows(table: Table, candidates: DataFrame) -> DataFrame:
    """Drop superseded and deleted daily rows by collapsing their keys into date ranges and anti-joining on those.

    Full rows are shuffled only if there are too many ranges to broadcast.
    """
    group_cols = [*table.history_key, _MERGE_PRIORITY_COL]
    trade_date = F.col("trade_date")
    ranges = (
        _flag_rows_to_drop(table, candidates.select(*table.key, _MERGE_PRIORITY_COL))
        .withColumn(
            "span",
            F.count_if(~F.col("goes")).over(
                Window.partitionBy(*group_cols).orderBy(trade_date)
            ),
        )
        .filter(F.col("goes") & (F.col(_MERGE_PRIORITY_COL) != _TOMBSTONE_PRIORITY))
        .groupBy(*group_cols, "span")
        .agg(F.min(trade_date).alias("span_start"), F.max(trade_date).alias("span_end"))
    )
    ranges = ranges.select(
        *(F.col(name).alias(f"span_{name}") for name in group_cols),
        "span_start",
        "span_end",
    )
    same_group = [F.col(name) == F.col(f"span_{name}") for name in group_cols]
    join_conditions = [
        *same_group,
        trade_date.between(F.col("span_start"), F.col("span_end")),
    ]
    rows = candidates.filter(F.col(_MERGE_PRIORITY_COL) != _TOMBSTONE_PRIORITY)
    return rows.join(
        broadcast_if_small(ranges, _MAX_BROADCAST_RANGES), join_conditions, "left_anti"
    )


def _flag_rows_to_drop(table: Table, candidates: DataFrame) -> DataFrame:
    """Flag tombstones and superseded rows in `goes`. Tied incoming duplicates are both kept and fail the write."""
    if table.is_daily:
        # A single shuffle serves the window below and the primary and foreign key checks. It also colocates each
        # time series, which improves compression.
        candidates = candidates.repartition(*table.history_key)
    priority = F.col(_MERGE_PRIORITY_COL)
    max_priority = F.max(priority).over(Window.partitionBy(*table.key))
    return candidates.withColumn(
        "goes",
        ((priority < max_priority) | (priority == _TOMBSTONE_PRIORITY)).eqNullSafe(
            True
        ),
    )


def _list_partition_dirs(root: Folder, path: str) -> dict[str, str]:
    dir_names = (
        name for name in root.names_in(path) if name.startswith(_PARTITION_COL)
    )
    return {name.partition("=")[2]: f"{path}/{name}" for name in dir_names}


def _overlaps(part: str, periods: Collection[str] | None) -> bool:
    return periods is None or part == _UNPARTITIONED or part in periods


def _manifest_path(version: int) -> str:
    return f"manifests/{version:010d}.json"
