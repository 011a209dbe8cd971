"""Not-null, unique and foreign key constraints, none of which Parquet enforces."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.tables import Table

_VIOLATION_PREFIX = "Write refused: "


class ConstraintViolation(Exception):
    """Raised when a write violates a constraint. The target table is left unchanged."""


def count_required_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per required column with its null count and whether all the columns are free of nulls."""
    counts = rows.agg(
        F.count("*").alias("total_rows"),
        F.map_from_arrays(
            F.lit(list(columns)),
            F.array(*(F.count_if(F.isnull(name)) for name in columns)),
        ).alias("nulls"),
    )
    return counts.select(
        F.explode("nulls").alias("column_name", "null_rows"),
        "total_rows",
        (F.array_max(F.map_values("nulls")) == 0).alias("table_passes"),
    ).select("column_name", "total_rows", "null_rows", "table_passes")


def find_duplicate_keys(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that would occur more than once if `batch` were appended to `existing`."""
    all_keys = batch.select(*key, F.lit(True).alias("in_batch")).unionByName(
        existing.select(*key, F.lit(False).alias("in_batch"))
    )
    return (
        all_keys.groupBy(*key)
        .agg(
            F.count_if("in_batch").alias("batch_rows"),
            F.count_if(~F.col("in_batch")).alias("stored_rows"),
        )
        .filter(F.col("batch_rows") + F.col("stored_rows") > 1)
    )


def find_orphans(
    rows: DataFrame, parents: DataFrame, key: Sequence[str] = ("instrument_id",)
) -> DataFrame:
    """Return the rows whose foreign key has no match in `parents`."""
    return rows.join(parents, list(key), "left_anti")


def validate_insert(
    table: Table, batch: DataFrame, existing: DataFrame, parents: DataFrame | None
) -> None:
    """Raise `ConstraintViolation` unless `batch` can be appended to `existing` as is.

    The checks aggregate before shuffling, so a batch skewed towards one invalid key is rejected cheaply.
    """
    if (
        table.required
        and not count_required_nulls(batch, table.required)
        .filter("null_rows > 0")
        .isEmpty()
    ):
        raise ConstraintViolation(
            f"{table.name}: null in one of {', '.join(table.required)}"
        )
    if (
        parents is not None
        and not find_orphans(batch, parents, table.parent.key).isEmpty()
    ):
        raise ConstraintViolation(f"{table.name}: no match in {table.parent.name}")
    if not find_duplicate_keys(batch, existing, table.key).isEmpty():
        raise ConstraintViolation(f"{table.name}: repeated key")


def guarded(table: Table, rows: DataFrame, parents: DataFrame | None) -> DataFrame:
    """Return `rows` with inline checks that fail the job if an evaluated row violates a constraint of `table`.

    The checks run as part of the write. Keys are counted over a window, which needs no shuffle if the rows
    are already partitioned by part of the key. The error is raised from the last column because a filter could
    be pushed below an earlier join, where it would check rows that were never going to be written.
    """
    columns = rows.columns
    violations = {f"null in {name}": F.isnull(name) for name in table.required}
    if parents is not None:
        join_key = list(table.parent.key)
        rows = rows.join(
            parents.select(*join_key, F.lit(True).alias("has_parent")), join_key, "left"
        )
        violations[f"no match in {table.parent.name}"] = F.isnull("has_parent")
    for name in table.unique:
        violations[f"repeated {name}"] = F.count("*").over(Window.partitionBy(name)) > 1
    if table.key:
        violations["repeated key"] = (
            F.count("*").over(Window.partitionBy(*table.key)) > 1
        )
    if not violations:
        return rows

    rows = rows.withColumn(
        "fault",
        F.coalesce(*(F.when(cond, message) for message, cond in violations.items())),
    )
    key_json = F.to_json(F.struct(*table.key))
    error_expr = F.raise_error(
        F.concat(
            F.lit(f"{_VIOLATION_PREFIX}{table.name}: "),
            "fault",
            F.lit(" at "),
            key_json,
        )
    )
    last_column = columns[-1]
    checked_value = F.when(F.isnull("fault"), F.col(last_column)).otherwise(error_expr)
    return rows.withColumn(last_column, checked_value).select(*columns)


@contextmanager
def raising_violations() -> Iterator[None]:
    """Re-raise a job failure caused by `guarded` as a `ConstraintViolation`."""
    try:
        yield
    except Exception as error:
        match = re.search(
            f"USER_RAISED_EXCEPTION] {_VIOLATION_PREFIX}(.*}})", str(error)
        )
        if match:
            raise ConstraintViolation(match.group(1)) from error
        raise
