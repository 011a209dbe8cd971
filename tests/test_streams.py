"""Tests that streaming results match batch results regardless of batching, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barmart import Warehouse
from barmart.operators.loading import Selection
from barmart.plans import loads, maintenance
from barmart.plans.marts import read_metrics_with_ticker
from barmart.queries import landing_sql, streams_sql
from barmart.sources.landing import read_files, stream_files
from barmart.streaming import bars, candles
from barmart.tables import (
    CANDLES,
    INSTRUMENTS,
    MARKET_DATA,
    METRIC_COLUMNS,
    RAW_BARS,
    STAGED_BARS,
    TICKER_DATE_KEY,
)
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after committing a batch but before Spark checkpoints it, forcing a replay."""

    def purge(self, keep_versions=1):
        raise RuntimeError("planned crash")


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes rows to a new landing file and returns a stream over all landing files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def add_file(table, rows):
        pq.write_table(
            samples.make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return stream_files(spark, str(landing_dir), table)

    return add_file


@pytest.fixture
def run_in_parts(spark, warehouse, land):
    """Provide a generator that streams a table in three runs, crashing the second and yielding a snapshot after each."""

    def run(start_query, table):
        for batch_index, batch_rows in enumerate(split_into_random_batches(table)):
            stream_df = land(table, batch_rows)
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="planned crash"):
                    start_query(
                        stream_df, CrashingWarehouse(spark, warehouse.location)
                    ).awaitTermination()
            else:
                start_query(
                    stream_df, Warehouse(spark, warehouse.location)
                ).awaitTermination()
            yield warehouse.snapshot()

    return run


def split_into_random_batches(table):
    rows = samples.make_edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def adopt(warehouse, folder, table):
    with warehouse.transaction() as txn:
        txn.adopt(table, f"{folder}/{table.name}.parquet")


def test_raw_upsert(warehouse, awkward_folder, run_in_parts):
    adopt(warehouse, awkward_folder, RAW_BARS)
    *_, final_snapshot = run_in_parts(candles.upsert_raw, CANDLES)
    assert_same_rows(
        final_snapshot.read(RAW_BARS),
        run_sql(awkward_folder, streams_sql.NEWEST_RAW_BARS),
    )
    rejected_sql = f"SELECT candle_id, problem FROM ({landing_sql.CANDLES_AS_RAW_ROWS}) WHERE problem IS NOT NULL"
    rejected_df = final_snapshot.read(candles.REJECTED_CANDLES).select(
        "candle_id", "problem"
    )
    assert_same_rows(rejected_df, run_sql(awkward_folder, rejected_sql))


def test_instrument_registry_keeps_ids_stable(warehouse, awkward_folder, run_in_parts):
    adopt(warehouse, awkward_folder, INSTRUMENTS)
    previous_instruments = set(warehouse.read(INSTRUMENTS).collect())
    for snapshot in run_in_parts(candles.register_tickers, CANDLES):
        current_instruments = set(snapshot.read(INSTRUMENTS).collect())
        assert previous_instruments <= current_instruments
        previous_instruments = current_instruments
    columns = "ticker, exchange, currency, first_fetched_at, last_fetched_at"
    assert_same_rows(
        warehouse.sql(
            f"SELECT {columns} FROM stg_instruments LEFT JOIN ticker_activity USING (ticker)"
        ),
        run_sql(
            awkward_folder,
            f"SELECT {columns} FROM ({streams_sql.REGISTERED_INSTRUMENTS})",
        ),
    )


def test_feed_monitor(awkward_folder, run_in_parts):
    *_, final_snapshot = run_in_parts(candles.monitor_feed, CANDLES)
    expected = run_sql(awkward_folder, streams_sql.HOURLY_FEED_QUALITY)
    assert_same_rows(final_snapshot.read(candles.FEED_QUALITY), expected)


def test_mart_refresh(warehouse, awkward_folder, run_in_parts):
    for snapshot in run_in_parts(bars.refresh_layers, RAW_BARS):
        assert (
            snapshot.read(MARKET_DATA).count() == snapshot.read(STAGED_BARS).count() > 0
        )
    metrics_df = read_metrics_with_ticker(warehouse).select(
        *TICKER_DATE_KEY, "close", *METRIC_COLUMNS
    )
    assert_same_rows(metrics_df, run_sql(awkward_folder, streams_sql.RAW_METRICS))


def test_latest_drawdown(awkward_folder, run_in_parts):
    *_, final_snapshot = run_in_parts(bars.track_drawdown, STAGED_BARS)
    assert_same_rows(
        final_snapshot.read(bars.LATEST_DRAWDOWN),
        run_sql(awkward_folder, streams_sql.LATEST_DRAWDOWNS),
    )


def test_extreme_move_alerts(warehouse, awkward_folder, run_in_parts):
    adopt(warehouse, awkward_folder, INSTRUMENTS)
    *_, final_snapshot = run_in_parts(bars.alert_extreme_moves, STAGED_BARS)
    assert_same_rows(
        final_snapshot.read(bars.ALERTS),
        run_sql(awkward_folder, streams_sql.EXTREME_MOVE_ALERTS),
    )


def test_late_arriving_bar_retracts_alert_on_next_bar(spark, warehouse, land):
    with warehouse.transaction() as txn:
        txn.replace(
            INSTRUMENTS,
            samples.make_dataframe(
                spark, INSTRUMENTS, [samples.make_instrument(1, "A")]
            ),
        )

    def ingest_and_get_alerts(*closes_by_day):
        rows = [
            bar
            for day_number, close in closes_by_day
            for bar in samples.make_staged_bars(1, [close], day_number)
        ]
        bars.alert_extreme_moves(land(STAGED_BARS, rows), warehouse).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(bars.ALERTS), "trade_date", "prev_close"
        )

    assert ingest_and_get_alerts((-20, 100.0), (20, 108.0)) == [
        (samples.day(20), 100.0)
    ]
    assert ingest_and_get_alerts((-10, 101.0)) == [(samples.day(20), 101.0)]
    assert ingest_and_get_alerts((-5, 104.0)) == []


def test_alerts_find_adjacent_bars_without_scanning_other_years(
    spark, warehouse, land, scanned
):
    with warehouse.transaction() as txn:
        txn.replace(
            INSTRUMENTS,
            samples.make_dataframe(
                spark, INSTRUMENTS, [samples.make_instrument(1, "A")]
            ),
        )
    existing_bars = samples.make_staged_bars(
        1, [99.0, 98.0, 100.0], -800
    ) + samples.make_staged_bars(1, [101.0, 102.0, 103.0], 800)
    bars.alert_extreme_moves(
        land(STAGED_BARS, existing_bars), warehouse
    ).awaitTermination()
    scanned.clear()
    bars.alert_extreme_moves(
        land(STAGED_BARS, samples.make_staged_bars(1, [50.0])), warehouse
    ).awaitTermination()
    assert {year for _, year in scanned} == {2024}
    assert collect_sorted_rows(warehouse.read(bars.ALERTS), "prev_close", "close") == [
        (50.0, 101.0),
        (100.0, 50.0),
    ]


def test_rebuild_clears_stale_closes_for_reassigned_instrument_id(
    spark, warehouse, tmp_path
):
    for ticker, day_number, close in (("M", 1, 200.0), ("A", 2, 10.0)):
        candles_df = samples.make_dataframe(
            spark, CANDLES, [samples.make_candle(1, ticker, day_number, close)]
        )
        loads.full_rebuild(warehouse, candles_df, Selection.typed(ticker))
        assert bars.ALERT_CLOSES not in warehouse.snapshot()
        warehouse.read(STAGED_BARS).write.parquet(
            str(tmp_path / "bars"), mode="overwrite"
        )
        stream_df = stream_files(spark, str(tmp_path / "bars"), STAGED_BARS)
        bars.alert_extreme_moves(stream_df, warehouse).awaitTermination()
        assert collect_sorted_rows(
            warehouse.read(bars.ALERT_CLOSES), "instrument_id", "close"
        ) == [(1, close)]
    assert warehouse.read(bars.ALERTS).isEmpty()


def test_stream_repopulates_dropped_table(spark, warehouse, land):
    stream_df = land(CANDLES, [samples.make_candle(1, "A", 1, 5.0)])
    candles.upsert_raw(stream_df, warehouse).awaitTermination()
    maintenance.drop_tables(Warehouse(spark, warehouse.location))
    candles.upsert_raw(
        stream_df, Warehouse(spark, warehouse.location)
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(RAW_BARS), "ticker", "close") == [
        ("A", 5.0)
    ]


def test_upsert_breaks_timestamp_ties_by_highest_id_regardless_of_arrival_order(
    warehouse, land
):
    for candle_id in (2, 3, 1):
        stream_df = land(
            CANDLES, [samples.make_candle(candle_id, "A", 1, 10.0 * candle_id)]
        )
        query = candles.upsert_raw(stream_df, warehouse)
        query.awaitTermination()
    assert collect_sorted_rows(warehouse.read(RAW_BARS), "close") == [(30.0,)]
    assert not query.lastProgress["stateOperators"]


def test_deduplicate(spark, awkward_folder, land, tmp_path):
    output_path = str(tmp_path / "firsts")
    for batch_rows in split_into_random_batches(CANDLES):
        candles.deduplicate(
            land(CANDLES, batch_rows), output_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    expected = run_sql(awkward_folder, streams_sql.DISTINCT_CANDLES)
    assert_same_rows(read_files(spark, output_path, CANDLES), expected)
