"""Tests for data quality checks and summaries against hand-calculated results."""

import math

import numpy as np
import pytest

from barmart.queries import market, quality, reports
from barmart.tables import INSTRUMENTS, RAW_BARS, STAGED_BARS
from tests.comparing import collect_sorted_rows
from tests.samples import (
    day,
    make_staged_bars,
    make_instrument,
    make_raw_bar,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, input_tables):
        result_df = query(spark, write_tables(tmp_path, input_tables))
        return collect_sorted_rows(result_df, *result_df.columns)

    return run_query


def test_gaps_count_trading_days_and_nearby_gaps_share_refetch_request(result):
    days_by_ticker = {
        "FULL": [1, 2, 5, 6, 7, 8, 60, 61],
        "A": [1, 6, 8, 61],
        "a ": [5, 7],
    }
    input_tables = {
        RAW_BARS: [
            make_raw_bar(ticker, day_number, None)
            for ticker in days_by_ticker
            for day_number in days_by_ticker[ticker]
        ]
    }
    assert result(quality.raw_gaps, input_tables) == [
        ("A", day(2), day(5), 2),
        ("A", day(7), day(7), 1),
        ("A", day(60), day(60), 1),
        ("a ", day(6), day(6), 1),
    ]
    assert result(quality.refetch_requests, input_tables) == [
        ("A", day(2), day(7), 2, 3, True),
        ("A", day(60), day(60), 1, 1, True),
        ("a ", day(6), day(6), 1, 1, False),
    ]


def test_reconciliation_compares_highest_ranked_source(result):
    raw_rows = [
        make_raw_bar("A", 1, 9.0),
        make_raw_bar("A", 1, 1.0, source="mirror"),
        make_raw_bar("A", 2, None),
        make_raw_bar("A", 3, 4.0),
    ]
    raw_rows += [
        make_raw_bar("A", 5, 5.0),
        make_raw_bar("NEW", 7, 1.0),
        make_raw_bar(" ", 1, 1.0),
    ]
    staged_rows = make_staged_bars(1, [1.0, None, 3.0, 4.0]) + make_staged_bars(
        2, [1.0]
    )
    input_tables = {
        RAW_BARS: raw_rows,
        INSTRUMENTS: [make_instrument(1, "A")],
        STAGED_BARS: staged_rows,
    }
    assert result(quality.layer_reconciliation, input_tables) == [
        ("A", 2, 1, 1, 1, day(3)),
        ("NEW", 0, 0, 1, 0, day(7)),
    ]


def test_beta_excludes_instrument_from_its_market_benchmark(result):
    daily_returns = np.array([0, *[0.01, -0.02] * 10])
    bars = make_staged_bars(
        1, np.cumprod(1 + daily_returns).tolist()
    ) + make_staged_bars(2, np.cumprod(1.004 + 2 * daily_returns).tolist())
    assert result(market.market_beta, {STAGED_BARS: bars}) == [
        pytest.approx((1, "2024", 20, 0.5, -0.002, 1)),
        pytest.approx((2, "2024", 20, 2, 0.004, 1)),
    ]


def test_latest_snapshot_distinguishes_one_year_high_from_all_time_high(result):
    bars = (
        make_staged_bars(1, [200.0], -363)
        + make_staged_bars(1, [100.0, 150.0])
        + make_staged_bars(3, [1.0], 9)
    )
    input_tables = {
        STAGED_BARS: bars,
        INSTRUMENTS: [make_instrument(1, "A"), make_instrument(2, "IDLE")],
    }
    assert result(reports.latest_snapshot, input_tables) == [
        ("A", day(2), 7, 150.0, 0.5, 150.0, 0.5, -0.25, 150.0, 100.0),
        ("IDLE", *[None] * 9),
    ]


def test_risk_summary_computes_tail_risk_at_fifth_percentile(result):
    input_tables = {
        STAGED_BARS: make_staged_bars(1, [100.0, 50.0, 40.0, *[68.0] * 19]),
        INSTRUMENTS: [make_instrument(1, "A")],
    }
    volatility = math.sqrt(252 * (0.5**2 + 0.2**2 + 0.7**2) / 21)
    (summary,) = result(reports.instrument_risk_summary, input_tables)
    assert summary == pytest.approx(("A", 21, 0, volatility, -0.2, -0.35, -0.6))
