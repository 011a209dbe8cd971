"""End-to-end job tests on a year-partitioned warehouse: reruns, failures, restarts and partial refreshes."""

from functools import partial
from unittest.mock import ANY, Mock

import pytest

from barmart import Warehouse
from barmart.operators.loading import Selection
from barmart.operators.metrics import with_metrics
from barmart.plans import loads, marts, raw, recovery, staging
from barmart.queries import jobs_sql
from barmart.queries.inputs import read_tables
from barmart.tables import (
    CANDLES,
    INSTRUMENTS,
    LOAD_REQUESTS,
    MARKET_METRICS,
    ORPHAN_BARS,
    RAW_BARS,
    STAGED_BARS,
    WAREHOUSE_TABLES,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import (
    make_candle,
    day,
    make_dataframe,
    make_staged_bars,
    hour,
    make_instrument,
    make_raw_bar,
    make_load_request,
    write_tables,
)


def adopt(warehouse, folder, tables=(RAW_BARS, INSTRUMENTS, STAGED_BARS)):
    with warehouse.transaction() as txn:
        for table in tables:
            txn.adopt(table, f"{folder}/{table.name}.parquet")


def make_feed_inputs(spark, candles, tickers="A,B,M"):
    return make_dataframe(spark, CANDLES, candles), make_dataframe(
        spark, LOAD_REQUESTS, [make_load_request(1, tickers)]
    )


def folders(warehouse, *tables):
    return [sorted(warehouse.snapshot().folders(table)) for table in tables]


def assert_marts_are_current(warehouse):
    recomputed = with_metrics(warehouse.read(STAGED_BARS))
    for mart in marts.MARTS:
        assert_same_rows(warehouse.read(mart), mart.conform(recomputed))


def test_incremental_load_preserves_ids_and_recomputes_metrics_after_correction(
    spark, warehouse
):
    loads.incremental_load(
        warehouse,
        *make_feed_inputs(
            spark, [make_candle(1, "M", 0, 10.0), make_candle(2, "M", 1, 20.0)]
        ),
    )
    initial_instruments = warehouse.read(INSTRUMENTS).collect()
    next_inputs = make_feed_inputs(
        spark,
        [
            make_candle(3, "M", 0, 40.0),
            make_candle(4, "A", 1, 1.0),
            make_candle(5, "UNASKED", 1, 1.0),
        ],
    )
    reports = loads.incremental_load(warehouse, *next_inputs)

    assert (
        warehouse.read(INSTRUMENTS).filter("ticker = 'M'").collect()
        == initial_instruments
    )
    assert collect_sorted_rows(
        warehouse.read(MARKET_METRICS), "instrument_id", "trade_date", "return"
    ) == [
        (1, day(0), None),
        (1, day(1), -0.5),
        (2, day(1), None),
    ]
    assert collect_sorted_rows(
        reports["report_load_counts"], "ticker", "fetched_rows"
    ) == [("A", 1), ("B", 0), ("M", 1)]
    assert collect_sorted_rows(
        reports["report_load_outcomes"], "status", "affected_rows"
    ) == [("applied", 2)]
    assert collect_sorted_rows(
        reports["report_staging_profile"], "ticker", "total_rows"
    ) == [("A", 1), ("M", 2)]
    assert tuple(reports["report_mart_summary"].first()) == (3, 3, day(0), day(1))


def test_full_rebuild_replaces_existing_rows_and_rolls_back_on_failure(
    spark, warehouse, awkward_folder, monkeypatch
):
    adopt(warehouse, awkward_folder)
    marts.run_mart_rebuild(warehouse)
    before = folders(warehouse, *WAREHOUSE_TABLES)
    feed_inputs = make_feed_inputs(spark, [make_candle(1, "B", 1, 5.0)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(marts.MARTS, MARKET_METRICS, lambda bars: 1 / 0)
        loads.full_rebuild(warehouse, *feed_inputs)
    assert folders(warehouse, *WAREHOUSE_TABLES) == before

    loads.full_rebuild(warehouse, *feed_inputs)
    assert [warehouse.read(table).count() for table in WAREHOUSE_TABLES] == [1] * 5
    assert collect_sorted_rows(
        warehouse.read(INSTRUMENTS), "instrument_id", "ticker"
    ) == [(1, "B")]


def test_interrupted_load_leaves_no_partial_writes_and_resumes(
    spark, warehouse, awkward_folder
):
    adopt(warehouse, awkward_folder)
    marts.run_mart_rebuild(warehouse)
    old_staged, *old_marts = folders(warehouse, STAGED_BARS, *marts.MARTS)
    feed_inputs = read_tables(spark, awkward_folder, CANDLES, LOAD_REQUESTS)

    def run_load(before_step, run_id):
        reopened = Warehouse(spark, warehouse.location)
        loads.incremental_load(
            reopened, *feed_inputs, run_id=run_id, before_step=before_step
        )

    with pytest.raises(recovery.InjectedFailure):
        run_load(partial(recovery.stop_at, loads.Step.STAGED_BARS), run_id=None)
    registered_instruments = warehouse.read(INSTRUMENTS).toArrow()
    assert folders(warehouse, STAGED_BARS) == [old_staged]

    with pytest.raises(recovery.InjectedFailure):
        run_load(partial(recovery.stop_at, loads.Step.MARKET_METRICS), run_id="night")
    assert folders(warehouse, *marts.MARTS) == old_marts

    executed_steps = []
    run_load(executed_steps.append, run_id="night")
    assert sorted(executed_steps) == [loads.Step.MARKET_DATA, loads.Step.MARKET_METRICS]
    assert_same_rows(warehouse.read(INSTRUMENTS), registered_instruments)
    expected_counts = run_sql(awkward_folder, jobs_sql.ROWS_PER_LAYER)
    assert_same_rows(
        recovery.count_rows_per_layer(warehouse.snapshot()), expected_counts
    )


def test_new_instrument_does_not_reuse_id_of_orphaned_bars(warehouse, tmp_path):
    rows_by_table = {
        RAW_BARS: [make_raw_bar("NEW", 5, 7.0)],
        INSTRUMENTS: [make_instrument(1, "OLD")],
        STAGED_BARS: make_staged_bars(1, [1.0]) + make_staged_bars(2, [9.0]),
    }
    adopt(warehouse, write_tables(tmp_path, rows_by_table))
    staging.run_instrument_insert(warehouse)
    staging.run_staging_load(warehouse)
    assert collect_sorted_rows(
        warehouse.read(STAGED_BARS), "instrument_id", "close"
    ) == [(1, 1.0), (3, 7.0)]
    assert collect_sorted_rows(
        warehouse.read(ORPHAN_BARS), "instrument_id", "close"
    ) == [(2, 9.0)]


def test_partial_refresh_matches_rebuild_and_rerun_is_noop(warehouse, awkward_folder):
    adopt(warehouse, awkward_folder)
    marts.run_mart_rebuild(warehouse)
    marts.partial_refresh(warehouse)
    assert_marts_are_current(warehouse)

    before = folders(warehouse, *WAREHOUSE_TABLES)
    assert marts.partial_refresh(warehouse).isEmpty()
    assert folders(warehouse, *WAREHOUSE_TABLES) == before


def test_partial_refresh_does_not_rewrite_earlier_partitions(spark, warehouse):
    loads.full_rebuild(
        warehouse,
        *make_feed_inputs(
            spark, [make_candle(1, "A", -9, 8.0), make_candle(2, "A", 1, 4.0)]
        ),
    )
    (before,) = folders(warehouse, MARKET_METRICS)
    raw.upsert_batch(
        warehouse, make_dataframe(spark, CANDLES, [make_candle(3, "A", 2, 2.0)])
    )

    assert collect_sorted_rows(
        marts.partial_refresh(warehouse), "trade_date", "drawdown"
    ) == [(day(2), -0.75)]
    (after,) = folders(warehouse, MARKET_METRICS)
    assert [folder.rpartition("=")[2] for folder in after if folder in before] == [
        "2023-01-01"
    ]


def test_staging_reads_only_changed_partitions_unless_instruments_were_edited(
    spark, warehouse, monkeypatch
):
    raw.run_raw_load(
        warehouse,
        *make_feed_inputs(
            spark, [make_candle(1, "A", -9, 8.0), make_candle(2, "A", 1, 4.0)]
        ),
    )
    staging.run_staging_load(warehouse)
    stage_bars_spy = Mock(wraps=staging.stage_bars)
    monkeypatch.setattr(staging, "stage_bars", stage_bars_spy)

    raw.upsert_batch(
        warehouse, make_dataframe(spark, CANDLES, [make_candle(3, "B", 2, 2.0)])
    )
    staging.run_staging_load(warehouse)
    stage_bars_spy.assert_called_with(ANY, {"2024-01-01"})

    with warehouse.transaction() as txn:
        txn.replace(INSTRUMENTS, txn.read(INSTRUMENTS).filter("ticker = 'B'"))
    staging.run_staging_load(warehouse)
    stage_bars_spy.assert_called_with(ANY, None)
    assert collect_sorted_rows(
        warehouse.read(STAGED_BARS), "instrument_id", "close"
    ) == [(2, 2.0), (3, 4.0), (3, 8.0)]


def test_partial_refresh_updates_stale_marts(warehouse, awkward_folder):
    adopt(warehouse, awkward_folder)
    marts.run_mart_rebuild(warehouse)
    staging.run_staging_load(warehouse)
    marts.partial_refresh(warehouse)
    assert_marts_are_current(warehouse)


def test_upsert_updates_timestamp_of_unchanged_rows_and_preserves_other_sources(
    spark, warehouse, tmp_path
):
    existing_rows = [
        make_raw_bar("A", 1, 1.0),
        make_raw_bar("A", 1, 5.0, source="mirror"),
    ]
    adopt(warehouse, write_tables(tmp_path, {RAW_BARS: existing_rows}), [RAW_BARS])
    actions = raw.upsert_batch(
        warehouse, make_dataframe(spark, CANDLES, [make_candle(1, "A", 1, 1.0, at=9)])
    )
    assert collect_sorted_rows(actions, "action") == [("unchanged",)]
    expected = make_dataframe(
        spark, RAW_BARS, [make_raw_bar("A", 1, 1.0, at=9), existing_rows[1]]
    )
    assert_same_rows(warehouse.read(RAW_BARS), expected)


def test_union_of_clean_and_suspect_bars_equals_raw_table(warehouse, awkward_folder):
    adopt(warehouse, awkward_folder)
    clean_df, suspect_df = raw.quarantine_suspect_bars(warehouse).values()
    assert_same_rows(
        clean_df.union(suspect_df.drop("reasons")), warehouse.read(RAW_BARS)
    )


def test_empty_feeds_write_nothing(spark, warehouse):
    assert raw.store_combined_batch(
        warehouse, {"table": make_dataframe(spark, CANDLES, [])}
    ).isEmpty()
    assert warehouse.snapshot().tables == []


def test_load_by_selection_matches_equivalent_request_table(
    spark, tmp_path, awkward_folder
):
    (candles,) = read_tables(spark, awkward_folder, CANDLES)
    request_args = (" zorva,\tянд,,UNSEEN,zorva", day(-5), day(20))
    by_table, by_selection = (
        Warehouse(spark, str(tmp_path / name)) for name in ("table", "selection")
    )
    expected = raw.run_raw_load(
        by_table,
        candles,
        make_dataframe(
            spark,
            LOAD_REQUESTS,
            [make_load_request(load_id, *request_args) for load_id in range(11)],
        ),
    )
    reports = raw.run_raw_load(by_selection, candles, Selection.typed(*request_args))

    assert_same_rows(by_selection.read(RAW_BARS), by_table.read(RAW_BARS))
    assert_same_rows(reports["report_load_outcomes"], expected["report_load_outcomes"])
    assert collect_sorted_rows(
        reports["report_load_outcomes"].filter("status = 'rolled_back'"), "load_id"
    ) == [(7,)]
    totals = (
        expected["report_load_counts"]
        .groupBy("ticker")
        .sum("fetched_rows")
        .toDF("ticker", "fetched_rows")
    )
    assert_same_rows(reports["report_load_counts"], totals)


def test_partial_refresh_prunes_old_partitions_and_matches_rebuild_after_corrections(
    spark, warehouse, scanned
):
    closes = {
        day_number: 50.0 + day_number % 7 for day_number in range(-1000, 5, 3)
    } | {-700: 90.0}
    loads.full_rebuild(
        warehouse,
        *make_feed_inputs(
            spark, [make_candle(n, "A", n, close) for n, close in closes.items()]
        ),
    )
    scanned.clear()
    assert marts.partial_refresh(warehouse).isEmpty() and not scanned

    raw.upsert_batch(
        warehouse, make_dataframe(spark, CANDLES, [make_candle(5, "A", 5, 45.0)])
    )
    assert collect_sorted_rows(marts.partial_refresh(warehouse), "drawdown") == [
        (-0.5,)
    ]
    # Only the 50-bar windows need to look back into the previous year's partition.
    assert {scan for scan in scanned if scan[1] < 2024} == {(STAGED_BARS.name, 2023)}
    assert_marts_are_current(warehouse)

    for day_number, close in ((-700, 51.0), (-1000, 25.0)):
        raw.upsert_batch(
            warehouse,
            make_dataframe(
                spark, CANDLES, [make_candle(6, "A", day_number, close, at=1)]
            ),
        )
        marts.partial_refresh(warehouse)
        assert_marts_are_current(warehouse)


def test_incremental_load_stages_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    loads.incremental_load(
        warehouse,
        *make_feed_inputs(
            spark, [make_candle(1, "A", -9, 8.0), make_candle(2, "A", 1, 4.0)]
        ),
    )
    stage_bars_spy = Mock(wraps=staging.stage_bars)
    monkeypatch.setattr(staging, "stage_bars", stage_bars_spy)
    loads.incremental_load(
        warehouse, *make_feed_inputs(spark, [make_candle(3, "B", 2, 2.0)])
    )
    stage_bars_spy.assert_called_once_with(ANY, {"2024-01-01"})
    assert collect_sorted_rows(
        warehouse.read(MARKET_METRICS), "instrument_id", "close"
    ) == [(1, 4.0), (1, 8.0), (2, 2.0)]


def test_validation_reports_match_hand_computed_values(spark, warehouse):
    candles = [
        make_candle(1, "B", 1, 10.0),
        make_candle(2, "B", 3, 15.0),
        make_candle(3, "A", 2, 7.0),
    ]
    reports = loads.full_rebuild(
        warehouse, *make_feed_inputs(spark, candles), now=hour(5)
    )
    expected_instruments = make_dataframe(
        spark, INSTRUMENTS, [(0, ticker, "MAIN", "RUB", hour(5)) for ticker in "AB"]
    )
    assert_same_rows(
        reports["report_instruments"],
        expected_instruments.drop("instrument_id"),
        in_order=True,
    )
    expected_coverage = [("A", day(2), day(2), 1), ("B", day(1), day(3), 2)]
    assert (
        list(map(tuple, reports["report_raw_coverage"].collect())) == expected_coverage
    )
    expected_preview = [(day(1), 10.0, None), (day(2), 7.0, None), (day(3), 15.0, 10.0)]
    assert (
        sorted(map(tuple, reports["report_market_data_preview"].collect()))
        == expected_preview
    )
    assert collect_sorted_rows(
        reports["report_metrics_preview"], "ma_20", "return"
    ) == [(7.0, None), (10.0, None), (12.5, 0.5)]


def test_mart_rebuild_quarantines_orphans_and_previews_ten_rows(warehouse, tmp_path):
    rows_by_table = {
        INSTRUMENTS: [make_instrument(1, "A")],
        STAGED_BARS: make_staged_bars(1, [1.0] * 12) + make_staged_bars(2, [9.0]),
    }
    adopt(warehouse, write_tables(tmp_path, rows_by_table), rows_by_table)
    reports = marts.run_mart_rebuild(warehouse)
    assert collect_sorted_rows(
        warehouse.read(ORPHAN_BARS), "instrument_id", "trade_date", "close"
    ) == [(2, day(1), 9.0)]
    assert tuple(reports["report_mart_summary"].first()) == (12, 12, day(1), day(12))
    assert (
        reports["report_market_data_preview"].count()
        == reports["report_metrics_preview"].count()
        == 10
    )
