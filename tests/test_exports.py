"""Tests for report sort order and exports to fixed paths."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from barmart import Warehouse
from barmart.plans import analysis, marts
from barmart.queries import reports_sql
from barmart.sources.exports import write_exports
from barmart.tables import INSTRUMENTS, STAGED_BARS
from tests.comparing import assert_same_rows, run_sql
from tests.samples import day, make_flat_ohlcv, make_instrument, write_tables


def build_marts(warehouse, folder):
    with warehouse.transaction() as txn:
        for table in (INSTRUMENTS, STAGED_BARS):
            txn.adopt(table, f"{folder}/{table.name}.parquet")
        marts.write_marts(txn)


def test_standard_reports_have_expected_sort_order(warehouse, tmp_path):
    # Day 0 is 2023-12-31, so the bars span two years.
    closes_and_volumes = {
        1: [(100.0, 10), (80.0, 30), (120.0, 2)],
        2: [(10.0, 10), (11.0, 90), (9.9, 5)],
    }
    bars = [
        (instrument_id, day(day_number), *make_flat_ohlcv(*bar))
        for instrument_id, series in closes_and_volumes.items()
        for day_number, bar in enumerate(series)
    ]
    rows_by_table = {
        INSTRUMENTS: [make_instrument(1, "B"), make_instrument(2, "A")],
        STAGED_BARS: bars,
    }
    build_marts(warehouse, write_tables(tmp_path, rows_by_table))
    *ordered_reports, counts_report = analysis.build_standard_reports(
        warehouse.snapshot()
    )

    def format_label(row):
        return f"{row.ticker}{row.year if 'year' in row else (row.trade_date - day(0)).days}"

    assert {
        report.name: " ".join(map(format_label, report.rows.collect()))
        for report in ordered_reports
    } == {
        "worst_returns": "A0 B0 B1 A2 A1 B2",
        "best_returns": "B2 A1 A2 B1 A0 B0",
        "deepest_drawdowns": "B1 A2 A0 A1 B0 B2",
        "largest_drawdowns": "B1 A2 A0 A1 B0 B2",
        "volume_spikes": "A1 B1 A0 B0 A2 B2",
        "above_ma20": "B2 A1",
        "yearly_avg_return": "A2023 B2023 A2024 B2024",
        "yearly_avg_volatility": "A2023 B2023 A2024 B2024",
    }
    assert tuple(counts_report.rows.first()) == (2, 2, 4)


def test_dashboard_refresh_overwrites_same_path(
    spark, warehouse, awkward_folder, tmp_path
):
    rows_by_table = {
        INSTRUMENTS: [make_instrument(1, "GONE")],
        STAGED_BARS: [(1, day(1), *make_flat_ohlcv(1.0))],
    }
    for folder in (write_tables(tmp_path, rows_by_table), awkward_folder):
        build_marts(warehouse, folder)
        analysis.refresh_dashboard(
            Warehouse(spark, warehouse.location), str(tmp_path / "out")
        )
        for name, sql in [
            (analysis.DASHBOARD_FEED, reports_sql.DASHBOARD_SERIES),
            (analysis.DASHBOARD_TOTALS, reports_sql.DASHBOARD_TOTALS),
        ]:
            assert_same_rows(
                spark.read.parquet(str(tmp_path / "out" / name)), run_sql(folder, sql)
            )


def test_empty_export_replaces_previous_version_but_failed_export_does_not(
    spark, tmp_path
):
    write_exports(spark, str(tmp_path), {"one": spark.range(50), "two": spark.range(3)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('planned')) AS id")
    with pytest.raises(SparkRuntimeException, match="planned"):
        write_exports(spark, str(tmp_path), {"one": spark.range(1), "two": failing_df})
    assert sorted(path.name for path in tmp_path.iterdir()) == ["one", "two"]
    assert pq.read_table(tmp_path / "one").num_rows == 50

    write_exports(spark, str(tmp_path), {"one": spark.range(0)})
    assert [pq.read_table(tmp_path / name).shape for name in ("one", "two")] == [
        (0, 1),
        (3, 1),
    ]
    assert [
        pq.read_table(path).num_rows for path in tmp_path.glob("_superseded/*/one")
    ] == [50]


def test_does_not_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    with pytest.raises(FileExistsError, match="mine"):
        write_exports(spark, str(tmp_path), {"mine": spark.range(1)})
    assert [path.name for path in tmp_path.rglob("*")] == ["mine"]


def test_export_is_zstd_compressed_and_readable_without_spark(spark, tmp_path):
    write_exports(spark, str(tmp_path), {"one": spark.range(50, numPartitions=1)})
    (parquet_file,) = map(pq.ParquetFile, tmp_path.glob("one/*.parquet"))
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert parquet_file.read()["id"].to_pylist() == list(range(50))
