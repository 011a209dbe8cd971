"""Tests for warehouse transactions, merges, constraints and cleanup."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrameWriter

from barmart import Warehouse, runtime
from barmart.operators import constraints
from barmart.operators.constraints import ConstraintViolation
from barmart.plans import maintenance
from barmart.sources.warehouse import ConcurrentWriteError, TableNotFoundError
from barmart.tables import INSTRUMENTS, LOAD_REQUESTS, RAW_BARS, STAGED_BARS
from tests.comparing import collect_sorted_rows
from tests.samples import (
    day,
    make_dataframe,
    make_staged_bars,
    make_instrument,
    make_raw_bar,
    make_load_request,
    write_tables,
)


def replace_table(warehouse, table, rows):
    with warehouse.transaction() as txn:
        txn.replace(table, make_dataframe(warehouse.spark, table, rows))


def merge(warehouse, rows, **options):
    with warehouse.transaction() as txn:
        txn.merge(RAW_BARS, make_dataframe(warehouse.spark, RAW_BARS, rows), **options)


def list_data_folders(warehouse):
    root = Path(urlsplit(warehouse.location).path)
    return sorted(path.name.partition("-")[0] for path in root.glob("data/*"))


@pytest.mark.parametrize("period", [None, "year", "month"])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, period):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), period)
    replace_table(
        warehouse,
        RAW_BARS,
        [
            make_raw_bar("A", -400, 1.0),
            make_raw_bar("A", 1, 2.0),
            make_raw_bar("A", 400, 3.0),
        ],
    )
    deletes_df = make_dataframe(
        spark,
        RAW_BARS,
        [make_raw_bar("A", 400, None), make_raw_bar("NEVER", 900, None)],
    )
    merge(
        warehouse,
        [make_raw_bar("A", 1, None, at=-5), make_raw_bar("B", 2, 4.0)],
        delete=deletes_df,
    )
    assert collect_sorted_rows(
        warehouse.read(RAW_BARS), "ticker", "trade_date", "close"
    ) == [
        ("A", day(-400), 1.0),
        ("A", day(1), None),
        ("B", day(2), 4.0),
    ]


def test_merge_rewrites_only_affected_partitions(warehouse):
    replace_table(
        warehouse, RAW_BARS, [make_raw_bar("A", -400, 1.0), make_raw_bar("A", 1, 2.0)]
    )
    folders_before = set(warehouse.snapshot().folders(RAW_BARS))
    merge(warehouse, [])
    assert set(warehouse.snapshot().folders(RAW_BARS)) == folders_before
    merge(warehouse, [make_raw_bar("A", 2, 3.0)])
    unchanged_folders = folders_before & set(warehouse.snapshot().folders(RAW_BARS))
    assert [folder.rpartition("=")[2] for folder in unchanged_folders] == ["2022-01-01"]


def test_merge_by_latest_keeps_newer_rows_and_updates_on_ties(warehouse):
    replace_table(
        warehouse,
        RAW_BARS,
        [make_raw_bar("A", day_number, 1.0, at=5) for day_number in (1, 2, 3)],
    )
    merge(
        warehouse,
        [
            make_raw_bar("A", day_number, 2.0, at=3 + day_number)
            for day_number in (1, 2, 3)
        ],
        latest="ingested_at",
    )
    assert [
        close
        for _, close in collect_sorted_rows(
            warehouse.read(RAW_BARS), "trade_date", "close"
        )
    ] == [1.0, 2.0, 2.0]


def test_reopened_warehouse_keeps_original_partition_granularity(spark, warehouse):
    replace_table(
        warehouse, RAW_BARS, [make_raw_bar("A", 1, 1.0), make_raw_bar("A", 40, 1.0)]
    )
    reopened = Warehouse(spark, warehouse.location, "month")
    merge(reopened, [make_raw_bar("A", 40, 2.0)])
    assert collect_sorted_rows(reopened.read(RAW_BARS), "close") == [(1.0,), (2.0,)]


@pytest.mark.parametrize(("broadcast_rows", "checked"), [(100, 2), (1, 51)])
def test_small_merge_shuffles_and_validates_only_incoming_rows(
    warehouse, monkeypatch, broadcast_rows, checked
):
    replace_table(
        warehouse,
        RAW_BARS,
        [make_raw_bar("A", day_number, 1.0) for day_number in range(1, 51)],
    )
    plans = []
    validation_spy = Mock(wraps=constraints.guarded)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(constraints, "guarded", validation_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    merge(warehouse, [make_raw_bar("A", 50, 2.0), make_raw_bar("A", 51, 2.0)])

    assert (
        collect_sorted_rows(warehouse.read(RAW_BARS), "close")
        == [(1.0,)] * 49 + [(2.0,)] * 2
    )
    assert validation_spy.call_args.args[1].count() == checked
    target_plan = plans[0].rpartition("\n   +- ")[2]
    assert "FileScan" in target_plan and (
        "Exchange hashpartitioning" in target_plan
    ) == (checked > 2)


def test_first_merge_also_validates_adopted_rows(warehouse, tmp_path):
    write_tables(tmp_path, {RAW_BARS: [make_raw_bar("A", 1, 1.0)] * 2})
    with warehouse.transaction() as txn:
        txn.adopt(RAW_BARS, str(tmp_path / "raw_bars_daily.parquet"))
    with pytest.raises(ConstraintViolation, match="repeated key"):
        merge(warehouse, [make_raw_bar("B", 400, 1.0)])


@pytest.mark.parametrize("write", ["replace", "merge", "insert"])
@pytest.mark.parametrize(
    ("table", "rows", "reason"),
    [
        (RAW_BARS, [make_raw_bar(None, 2, 1.0)], "null in"),
        (RAW_BARS, [make_raw_bar("B", 2, 1.0)] * 2, "repeated key"),
        (
            INSTRUMENTS,
            [make_instrument(7, "X"), make_instrument(8, "X")],
            "repeated ticker",
        ),
        (STAGED_BARS, make_staged_bars(99, [1.0]), "no match in stg_instruments"),
    ],
)
def test_constraint_violation_rolls_back_write(
    spark, warehouse, write, table, rows, reason
):
    replace_table(warehouse, INSTRUMENTS, [make_instrument(1, "A")])
    replace_table(warehouse, RAW_BARS, [make_raw_bar("A", 1, 1.0)])
    maintenance.create_tables(warehouse)
    folders_before = warehouse.snapshot().folders(table), list_data_folders(warehouse)
    with pytest.raises(
        ConstraintViolation, match=reason
    ), warehouse.transaction() as txn:
        getattr(txn, write)(table, make_dataframe(spark, table, rows))
    assert (
        warehouse.snapshot().folders(table),
        list_data_folders(warehouse),
    ) == folders_before


def test_insert_accepts_new_keys_and_rejects_existing_keys(spark, warehouse):
    first_df, second_df = (
        make_dataframe(spark, RAW_BARS, [make_raw_bar("A", day_number, 1.0)])
        for day_number in (1, 2)
    )
    outcomes = [
        maintenance.try_insert(warehouse, RAW_BARS, df)
        for df in (first_df, second_df, first_df)
    ]
    assert outcomes == [True, True, False]
    assert warehouse.read(RAW_BARS).count() == 2


def test_transactions_are_atomic_and_isolated(spark, warehouse):
    replace_table(warehouse, INSTRUMENTS, [make_instrument(1, "A")])
    snapshot_before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace(
            INSTRUMENTS, make_dataframe(spark, INSTRUMENTS, [make_instrument(2, "B")])
        )
        txn.replace(
            STAGED_BARS, make_dataframe(spark, STAGED_BARS, make_staged_bars(2, [1.0]))
        )
        assert STAGED_BARS not in warehouse.snapshot()
        assert collect_sorted_rows(warehouse.read(INSTRUMENTS), "ticker") == [("A",)]
    assert collect_sorted_rows(warehouse.read(INSTRUMENTS), "ticker") == [("B",)]
    assert collect_sorted_rows(snapshot_before.read(INSTRUMENTS), "ticker") == [("A",)]


def test_commit_fails_after_concurrent_write(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as txn:
        txn.create(RAW_BARS)
        replace_table(
            Warehouse(spark, warehouse.location), INSTRUMENTS, [make_instrument(1, "A")]
        )
    assert [table.name for table in warehouse.snapshot().tables] == [INSTRUMENTS.name]


def test_drop_tables_deletes_only_files_written_by_current_run(
    spark, warehouse, tmp_path
):
    replace_table(
        Warehouse(spark, warehouse.location), INSTRUMENTS, [make_instrument(1, "A")]
    )
    replace_table(warehouse, STAGED_BARS, make_staged_bars(1, [1.0]))
    replace_table(warehouse, LOAD_REQUESTS, [make_load_request(1, "A")])
    external_path = (
        Path(write_tables(tmp_path, {RAW_BARS: [make_raw_bar("A", 1, 1.0)]}))
        / "raw_bars_daily.parquet"
    )
    with warehouse.transaction() as txn:
        txn.adopt(RAW_BARS, str(external_path))

    orphaned_folders = maintenance.drop_tables(warehouse)

    assert external_path.exists()
    assert list_data_folders(warehouse) == [LOAD_REQUESTS.name, INSTRUMENTS.name]
    assert len(orphaned_folders) == 1 and INSTRUMENTS.name in orphaned_folders[0]
    assert maintenance.drop_tables(warehouse) == orphaned_folders
    with pytest.raises(TableNotFoundError):
        warehouse.read(RAW_BARS)


def test_purge_preserves_retained_versions_and_referenced_partitions(warehouse):
    replace_table(
        warehouse, RAW_BARS, [make_raw_bar("A", -400, 1.0), make_raw_bar("A", 1, 1.0)]
    )
    for close in (2.0, 3.0, 4.0):
        merge(warehouse, [make_raw_bar("A", 1, close)])
    warehouse.purge(keep_versions=2)
    assert len(list_data_folders(warehouse)) == 3
    assert len(warehouse.unused_folders()) == 1
    warehouse.purge()
    partitions_on_disk = Path(urlsplit(warehouse.location).path).glob(
        "data/*/period_start=*"
    )
    assert {f"file:{path}" for path in partitions_on_disk} == set(
        warehouse.snapshot().folders(RAW_BARS)
    )
    assert len(list_data_folders(warehouse)) == 2
    assert collect_sorted_rows(warehouse.read(RAW_BARS), "close") == [(1.0,), (4.0,)]


def test_sql_exposes_all_tables_and_drops_temp_views(spark, warehouse):
    replace_table(warehouse, INSTRUMENTS, [make_instrument(1, "A")])
    maintenance.create_tables(warehouse)
    statement = "SELECT ticker FROM stg_instruments ANTI JOIN mart_market_data USING (instrument_id)"
    assert collect_sorted_rows(warehouse.sql(statement), "ticker") == [("A",)]
    assert not spark.catalog.tableExists(INSTRUMENTS.name)
