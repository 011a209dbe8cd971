"""Test metrics against hand-computed values and at window and block boundaries."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barmart.operators import events, metrics, rankings, staged_quality, summaries
from barmart.tables import BAR_KEY, STAGED_BARS
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import day, make_flat_ohlcv, make_dataframe, make_staged_bars


def column(df, name):
    return [row[-1] for row in collect_sorted_rows(df, *BAR_KEY, name)]


@pytest.fixture(scope="module")
def worked(spark):
    closes_and_volumes = {
        1: [(100.0, 1000), (102.0, 3000), (51.0, 2000), (127.5, 6000)],
        2: [(10.0, 0), (0.0, 0), (5.0, 30), (None, None), (8.0, 10)],
        3: [(None, 10), (4.0, 10)],
    }
    bars = [
        (instrument_id, day(day_number), *make_flat_ohlcv(*bar))
        for instrument_id, instrument_bars in closes_and_volumes.items()
        for day_number, bar in enumerate(instrument_bars)
    ]
    return metrics.with_metrics(make_dataframe(spark, STAGED_BARS, bars))


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        ("return", [None, 0.02, -0.5, 1.5, None, -1, None, None, None, None, None]),
        ("log_return", [None, 0.019803, -0.693147, 0.916291, *[None] * 7]),
        ("volatility_20", [None, 0, 0.26, 0.847270, None, 0, 0, 0, 0, None, None]),
        (
            "cumulative_return",
            [0, 0.02, -0.49, 0.275, 0, -1, -0.5, None, -0.2, None, None],
        ),
        ("ma_20", [100, 101, 84.333333, 95.125, 10, 5, 5, 5, 5.75, None, 4]),
        ("volume_ratio_20", [1, 1.5, 1, 2, None, None, 3, None, 1, 1, 1]),
        ("drawdown", [0, 0, -0.5, 0, 0, -1, -0.5, None, -0.2, None, 0]),
    ],
)
def test_metric_matches_hand_computed_values(worked, metric, expected):
    assert column(worked, metric) == pytest.approx(expected, abs=1e-6)


def test_large_move_count_excludes_exactly_two_percent(worked):
    assert tuple(summaries.count_large_moves(worked).first()) == (1, 2, 3)


def test_worst_returns_sorts_nulls_first_unless_dropped(worked):
    metrics_df = worked.withColumn("ticker", F.col("instrument_id").cast("string"))
    with_nulls, without_nulls = (
        rankings.worst_returns(metrics_df, drop_nulls=drop_nulls).collect()
        for drop_nulls in (False, True)
    )
    assert [row.return_pct for row in with_nulls] == [*[None] * 7, -100, -50, 2]
    assert [row.return_pct for row in without_nulls] == [-100, -50, 2, 150]


@pytest.mark.parametrize("frames", [(20, 50), (5, 7, 200)])
def test_rolling_windows_are_row_based_and_keep_precision_after_outlier(spark, frames):
    rng = np.random.default_rng(0)
    closes = pd.Series(100 + rng.normal(size=300)).mask(rng.random(300) < 0.1)
    closes[30], closes[120:150] = 1e12, np.nan
    bars = [
        (1, day(3 * n), *make_flat_ohlcv(None if np.isnan(close) else close))
        for n, close in closes.items()
    ]
    result = (
        metrics.with_metrics(make_dataframe(spark, STAGED_BARS, bars), frames)
        .orderBy("trade_date")
        .toPandas()
    )

    returns = closes.diff() / closes.shift()
    for size in frames:
        means = [window.mean() for window in closes.rolling(size)]
        stddevs = [window.std(ddof=0) for window in returns.rolling(size)]
        np.testing.assert_allclose(result[f"ma_{size}"], means, rtol=1e-13)
        np.testing.assert_allclose(result[f"volatility_{size}"], stddevs, rtol=1e-12)


def test_metrics_do_not_depend_on_future_bars(spark):
    bars = make_dataframe(
        spark,
        STAGED_BARS,
        make_staged_bars(
            1, [float(day_number * 7 % 31) for day_number in range(1, 90)]
        ),
    )
    up_to_cutoff = F.col("trade_date") <= day(57)
    assert_same_rows(
        metrics.with_metrics(bars).where(up_to_cutoff),
        metrics.with_metrics(bars.where(up_to_cutoff)),
    )


@pytest.mark.parametrize("decay", [0.94, 0.5, 1e-20])
def test_ewma_matches_pandas_across_many_blocks(spark, decay):
    rng = np.random.default_rng(4)
    closes = pd.Series(100 + rng.normal(size=15_000)).mask(rng.random(15_000) < 0.2)
    closes[:3] = np.nan
    bars = make_staged_bars(1, (None if np.isnan(close) else close for close in closes))
    variance = ((closes.diff() / closes.shift()) ** 2).ewm(
        alpha=1 - decay, adjust=False, ignore_na=True
    )
    result = metrics.with_ewma_volatility(
        make_dataframe(spark, STAGED_BARS, bars), decay
    )
    actual = np.array(column(result, "ewma_volatility"), dtype=float)
    np.testing.assert_allclose(actual, np.sqrt(variance.mean()), rtol=1e-9)


def test_drawdown_episode_ends_when_close_equals_peak(spark):
    bars = make_dataframe(
        spark,
        STAGED_BARS,
        make_staged_bars(1, [8.0, 8.0, 4.0, None, 4.0, 8.0, -1.0, 6.0]),
    )
    episodes = events.find_drawdown_episodes(bars)
    assert collect_sorted_rows(
        episodes, "peak_date", "trough_date", "depth", "bars", "recovery_date"
    ) == [
        (day(2), day(3), -0.5, 2, day(6)),
        (day(6), day(8), -0.25, 1, None),
    ]


def test_price_jumps_are_classified_by_kind(spark):
    bars = make_dataframe(
        spark,
        STAGED_BARS,
        make_staged_bars(1, [10.0, 100.0, 0.0, 10.0, 10.0, 5.0, 5.0, 50.0]),
    )
    assert column(staged_quality.find_price_jumps(bars), "kind") == [
        "spike",
        "rebound",
        "shift",
        "unconfirmed",
    ]


def test_closes_are_split_adjusted_and_bad_prices_set_to_null(spark):
    cases = [
        ([80, 800, 80, 21, 20, 41, 40], [40, None, 40, 42, 40, 41, 40]),
        ([100, 1000, 100, 1000, 100, 100], [100, None, 100, None, 100, 100]),
        ([100, 100, 50, 500, 50, 50], [50, 50, 50, None, 50, 50]),
        ([100, 100, 40, 40], [40, 40, 40, 40]),
        ([70, None, 70, 0, 10, -1, 10], [10, None, 10, None, 10, None, 10]),
        ([5, 5, 5, 50, 50, 5, 5, 5], [5] * 8),
        ([8, 8, 2], [8, 8, 2]),
    ]
    bars = [
        bar
        for instrument_id, (closes, _) in enumerate(cases)
        for bar in make_staged_bars(instrument_id, closes)
    ]
    adjusted = column(
        staged_quality.compute_adjusted_closes(
            make_dataframe(spark, STAGED_BARS, bars)
        ),
        "adjusted_close",
    )
    assert adjusted == pytest.approx(
        [close for _, expected in cases for close in expected]
    )
