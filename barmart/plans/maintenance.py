"""Maintenance jobs that create, populate, describe and drop tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.constraints import ConstraintViolation
from barmart.plans.reporting import overwrite_tables
from barmart.sources.warehouse import Snapshot, Warehouse
from barmart.tables import WAREHOUSE_TABLES, Table

log = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> None:
    """Create each of the five warehouse tables as an empty table if it does not exist."""
    with warehouse.transaction() as changes:
        changes.create(*WAREHOUSE_TABLES)


def drop_tables(warehouse: Warehouse) -> list[str]:
    """Drop only the five warehouse tables, dependents first. Streams then restart from the beginning.

    Data written by this `Warehouse` instance is deleted. Directories from earlier runs are never deleted here;
    their paths are returned so that a retention policy can clean them up.
    """
    with warehouse.transaction() as changes:
        changes.reset(*reversed(WAREHOUSE_TABLES))
    warehouse.purge()
    return warehouse.unused_folders()


def import_tables(warehouse: Warehouse, table_data: Mapping[Table, DataFrame]) -> None:
    """Copy existing tables into the warehouse as is. Orphaned rows are handled by the staging job."""
    with warehouse.transaction() as changes:
        overwrite_tables(
            changes,
            {Table(table.name, table.columns): df for table, df in table_data.items()},
        )


def try_insert(warehouse: Warehouse, table: Table, df: DataFrame) -> bool:
    """Append `df` and return True. On any constraint violation, log it, write nothing and return False."""
    try:
        with warehouse.transaction() as changes:
            changes.create(table)
            changes.insert(table, df)
    except ConstraintViolation as violation:
        log.warning("Write refused: %s", violation)
        return False
    return True


def count_table_rows(snapshot: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Return `table_name` and `row_count` for each table. The count is null if the table does not exist."""

    def count_rows(table: Table) -> DataFrame:
        table_name = F.lit(table.name).alias("table_name")
        if table in snapshot:
            return snapshot.read(table).agg(table_name, F.count("*").alias("row_count"))
        return snapshot.spark.range(1).select(
            table_name, F.lit(None).cast("bigint").alias("row_count")
        )

    return reduce(DataFrame.union, map(count_rows, tables))


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return the schema of every stored table, one row per column, along with the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        columns = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("column_type"),
            )
            for position, (name, data_type) in enumerate(table.columns.items(), start=1)
        )
        return count_table_rows(snapshot, [table]).select(
            "table_name", F.inline(F.array(*columns)), "row_count"
        )

    return reduce(DataFrame.union, map(describe_table, snapshot.tables))
