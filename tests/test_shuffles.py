"""Tests for the number of shuffles in warehouse jobs and the columns they include."""

import re

import pytest

from barmart import runtime
from barmart.operators import loading, staging
from barmart.operators.constraints import ConstraintViolation
from barmart.plans import loads, marts, recovery
from barmart.tables import (
    INSTRUMENTS,
    MARKET_DATA,
    MARKET_METRICS,
    RAW_BARS,
    STAGED_BARS,
)
from tests.comparing import collect_sorted_rows
from tests.samples import (
    make_candle,
    day,
    make_flat_ohlcv,
    make_dataframe,
    make_staged_bars,
    make_instrument,
    make_raw_bar,
)
from tests.test_jobs import assert_marts_are_current, make_feed_inputs
from tests.test_scale import NO_BROADCASTS, get_shuffle_keys
from tests.test_warehouse import merge, replace_table

TWO_YEAR_CANDLES = [
    make_candle(1, "A", -9, 8.0),
    make_candle(2, "A", 1, 4.0),
    make_candle(3, "A", 3, 5.0),
    make_candle(4, "B", 2, 2.0),
]


def get_shuffle_keys_for_column(column, plan):
    """Return the partition keys of each shuffle in a formatted plan whose input includes `column`."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
    )
    return [
        re.findall(r"(\w+)#", keys)
        for input_columns, keys in shuffles
        if column in re.findall(r"(\w+)#", input_columns)
    ]


def test_restarted_load_writes_marts_without_extra_shuffle(
    spark, warehouse, write_plans
):
    recovery.load_with_injected_failures(
        warehouse,
        *make_feed_inputs(spark, TWO_YEAR_CANDLES),
        [loads.Step.MARKET_METRICS]
    )
    for mart in (MARKET_DATA, MARKET_METRICS):
        assert get_shuffle_keys_for_column("close", write_plans[mart.name]) == [
            ["instrument_id"]
        ]
        assert collect_sorted_rows(
            warehouse.snapshot().read(mart, {"2023-01-01"}), "close"
        ) == [(8.0,)]
    assert_marts_are_current(warehouse)


def test_filtering_by_many_requests_does_not_shuffle_candles(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 3)
    configure(NO_BROADCASTS)
    unmatched_candles = [
        make_candle(5, "UNASKED", 1, 1.0),
        make_candle(6, "A", -9000, 1.0),
        make_candle(7, None, 1, 1.0),
    ]
    candles_df, requests = make_feed_inputs(
        spark, TWO_YEAR_CANDLES + unmatched_candles, "A,B,C,D,E"
    )
    accepted_df = loading.filter_accepted(
        candles_df,
        requests,
        runtime.materialize(loading.count_landed_candles(candles_df, requests)),
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        accepted_df._jdf.queryExecution(), "formatted"
    )
    assert get_shuffle_keys_for_column("trade_date", plan) == []
    assert collect_sorted_rows(accepted_df, "candle_id") == [(1,), (2,), (3,), (4,)]


def test_large_merge_shuffles_only_keys(warehouse, monkeypatch, write_plans):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    replace_table(warehouse, RAW_BARS, [])
    merge(
        warehouse,
        [make_raw_bar("A", day_number, 1.0) for day_number in range(1, 9)]
        + [make_raw_bar("B", 2, 1.0)],
    )
    deletes_df = make_dataframe(
        warehouse.spark,
        RAW_BARS,
        [make_raw_bar("A", day_number, None) for day_number in (6, 7)],
    )
    merge(
        warehouse,
        [make_raw_bar("A", day_number, 2.0) for day_number in (2, 3, 5, 7, 9)],
        delete=deletes_df,
    )
    assert get_shuffle_keys_for_column("close", write_plans[RAW_BARS.name]) == []
    closes = {1: 1.0, 2: 2.0, 3: 2.0, 4: 1.0, 5: 2.0, 8: 1.0, 9: 2.0}
    expected = [
        ("A", day(day_number), close) for day_number, close in closes.items()
    ] + [("B", day(2), 1.0)]
    assert (
        collect_sorted_rows(warehouse.read(RAW_BARS), "ticker", "trade_date", "close")
        == expected
    )


@pytest.mark.parametrize(
    "stored", [[], make_staged_bars(1, [1.0] * 3)], ids=["empty", "filled"]
)
@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        (
            [(1, None, *make_flat_ohlcv(1.0)), *make_staged_bars(1, [1.0])],
            "null in trade_date",
        ),
        (make_staged_bars(1, [1.0]) * 2, "repeated key"),
        (make_staged_bars(99, [1.0, 2.0]), "no match in stg_instruments"),
    ],
)
def test_large_merge_validates_input_keys(
    spark, warehouse, monkeypatch, stored, rows, reason
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    replace_table(warehouse, INSTRUMENTS, [make_instrument(1, "A")])
    replace_table(warehouse, STAGED_BARS, stored)
    with pytest.raises(
        ConstraintViolation, match=reason
    ), warehouse.transaction() as txn:
        txn.merge(STAGED_BARS, make_dataframe(spark, STAGED_BARS, rows))
    assert warehouse.read(STAGED_BARS).count() == len(stored)


def test_large_partial_refresh_does_not_shuffle_mart_rows(
    spark, warehouse, monkeypatch, write_plans
):
    loads.full_rebuild(warehouse, *make_feed_inputs(spark, TWO_YEAR_CANDLES))
    merge(warehouse, [make_raw_bar("A", 2, 16.0), make_raw_bar("NEW", 2, 1.0)])
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    assert collect_sorted_rows(marts.partial_refresh(warehouse), "close") == [
        (1.0,),
        (5.0,),
        (16.0,),
    ]
    assert [
        get_shuffle_keys_for_column("close", write_plans[mart.name])
        for mart in marts.MARTS
    ] == [[], []]
    assert_marts_are_current(warehouse)


def test_raw_and_staged_bars_are_compared_in_one_shuffle(spark, configure):
    configure(NO_BROADCASTS)
    raw_rows = [
        make_raw_bar("A", 1, None),
        make_raw_bar("A", 2, 1.0),
        make_raw_bar("A", 2, 3.0, source="mirror"),
        make_raw_bar("A", 4, None),
    ]
    instruments_df = make_dataframe(spark, INSTRUMENTS, [make_instrument(1, "A")]).hint(
        "broadcast"
    )
    staged_df = make_dataframe(
        spark, STAGED_BARS, make_staged_bars(1, [None, 1.0, 1.0])
    )
    changed_df = staging.find_changed_bars(
        make_dataframe(spark, RAW_BARS, raw_rows), instruments_df, staged_df
    )
    assert get_shuffle_keys(changed_df) == ["instrument_id"]
    assert collect_sorted_rows(changed_df, "trade_date", "close") == [
        (day(2), 3.0),
        (day(4), None),
    ]


def test_full_rebuild_shuffles_each_layer_once(spark, warehouse, write_plans):
    loads.full_rebuild(warehouse, *make_feed_inputs(spark, TWO_YEAR_CANDLES))
    assert get_shuffle_keys_for_column("trade_date", write_plans[RAW_BARS.name]) == [
        ["ticker"]
    ]
    assert get_shuffle_keys_for_column("trade_date", write_plans[STAGED_BARS.name]) == [
        ["instrument_id"]
    ]


def test_skewed_ticker_is_deduplicated_before_repartitioning(spark):
    candles_df, requests = make_feed_inputs(
        spark,
        [make_candle(1, "A", 1, 1.0)] * 20
        + [make_candle(n, "B", 1, 1.0) for n in range(2, 7)],
    )
    landed_counts_df = loading.count_landed_candles(candles_df, requests)
    repartitioned_df = loading.repartition_by_ticker(
        loading.filter_accepted(candles_df, requests, landed_counts_df),
        landed_counts_df,
        crowded_from=10,
    )
    assert collect_sorted_rows(
        repartitioned_df.groupBy("ticker").count(), "ticker", "count"
    ) == [("A", 1), ("B", 5)]
    assert collect_sorted_rows(
        loading.get_latest_candles(repartitioned_df), "candle_id"
    ) == [(1,), (6,)]


def test_filtering_comparison_by_large_batch_keys_adds_no_shuffle(spark, configure):
    configure(NO_BROADCASTS)
    raw_df = make_dataframe(
        spark,
        RAW_BARS,
        [make_raw_bar("A", day_number, 2.0) for day_number in (1, 2, 3, 4)],
    )
    batch_keys_df = make_dataframe(
        spark,
        RAW_BARS,
        [make_raw_bar("A", day_number, None) for day_number in (1, 2, 4, 5)],
    )["ticker", "trade_date"]
    instruments_df = make_dataframe(spark, INSTRUMENTS, [make_instrument(1, "A")]).hint(
        "broadcast"
    )
    changed_df = staging.find_changed_bars(
        raw_df,
        instruments_df,
        make_dataframe(spark, STAGED_BARS, make_staged_bars(1, [2.0, 1.0])),
        batch_keys_df,
    )
    assert get_shuffle_keys(changed_df) == ["instrument_id"]
    assert collect_sorted_rows(changed_df, "trade_date", "close") == [
        (day(2), 2.0),
        (day(4), 2.0),
    ]
