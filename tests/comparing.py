"""Helpers for comparing results by schema and rows, with a small floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, in_order: bool = False
) -> None:
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert _schema_signature(tables[0]) == _schema_signature(tables[1])
    actual_rows, expected_rows = (_to_tuples(table, in_order) for table in tables)
    assert len(actual_rows) == len(expected_rows)
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, got, wanted)
        ), f"{tables[0].column_names}\ngot    {got}\nwanted {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table, in_order: bool) -> list[tuple]:
    if not in_order:
        fields_floats_last = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by(
            [(field.name, "ascending") for field in fields_floats_last]
        )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=TOLERANCE)
    return got == wanted
