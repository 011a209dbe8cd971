"""Tests that sketches meet their error bounds and stratified samples are exact in size, uniform and reproducible."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmart.operators import estimates
from barmart.queries import market
from barmart.queries.inputs import read_staged_bars
from barmart.queries.inputs_sql import DATED_CANDLES_CTE
from tests.brute_force import KEY, load_bars_with_returns
from tests.comparing import assert_same_rows, run_sql


def test_quantiles_are_observed_returns_within_rank_error(spark, any_folder):
    returns_by_year = dict(
        iter(
            load_bars_with_returns(any_folder)
            .dropna(subset="return")
            .groupby("year")["return"]
        )
    )
    rows = market.approx_return_quantiles(spark, any_folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (year, p) for year in returns_by_year for p in estimates.PERCENTILES
    ]
    for year, percentile, count, estimate in rows:
        returns = returns_by_year[year]
        min_rank = (returns < estimate).sum() + 1
        max_rank = (returns <= estimate).sum()
        tolerance = 0.001 * count + 1
        assert count == len(returns) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_stay_accurate_after_merging_sketches(spark):
    returns = spark.range(400_000, numPartitions=16).selectExpr(
        "DATE '2024-01-01' AS trade_date", "double(id * 7919 % 400000 + 1) AS return"
    )
    for row in estimates.estimate_return_quantiles(returns).collect():
        assert row.estimate == pytest.approx(4000 * row.percentile, abs=41)


def test_feed_coverage_is_close_to_exact_counts(spark, any_folder):
    sql = f"WITH {DATED_CANDLES_CTE} SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, * FROM storable"
    seen_keys, expected = set(), []
    for day, rows in run_sql(any_folder, sql).to_pandas().groupby("day"):
        bar_keys = set(zip(rows["ticker"], rows["trade_date"], strict=True))
        seen_keys |= bar_keys
        counts = (rows["ticker"].nunique(), len(bar_keys), len(seen_keys))
        expected.append(
            (day, len(rows), *(pytest.approx(count, rel=0.03) for count in counts))
        )
    assert (
        sorted(map(tuple, market.approx_feed_coverage(spark, any_folder).collect()))
        == expected
    )


def test_stratified_sample_has_exact_sizes_and_no_date_bias(spark, any_folder):
    bars = load_bars_with_returns(any_folder)
    groups = bars.groupby(["instrument_id", "year"])
    bars = bars.assign(
        size=groups["trade_date"].transform("size"), position=groups.cumcount() + 0.5
    )
    sample = market.review_sample(spark, any_folder).toArrow().to_pandas()
    sampled_bars = bars.merge(
        sample[[*KEY, "close", "group_bars"]], on=[*KEY, "close"], validate="1:1"
    )

    assert (
        len(sampled_bars) == len(sample)
        and (sampled_bars["group_bars"] == sampled_bars["size"]).all()
    )
    assert (
        sampled_bars.groupby(["instrument_id", "year"])
        .size()
        .equals(groups.size().clip(upper=5))
    )
    relative_positions = (sampled_bars["position"] / sampled_bars["size"])[
        sampled_bars["size"] > 5
    ]
    assert abs((relative_positions - 0.5).sum()) <= 1.2 * np.sqrt(
        len(relative_positions)
    )


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(
    spark, realistic_folder
):
    bars = read_staged_bars(spark, realistic_folder)
    sample = estimates.sample_by_instrument_year(bars)
    assert_same_rows(
        estimates.sample_by_instrument_year(
            bars.orderBy(F.desc("volume")).repartition(5)
        ),
        sample,
    )
    assert (
        not estimates.sample_by_instrument_year(bars, seed=2)
        .exceptAll(sample)
        .isEmpty()
    )
