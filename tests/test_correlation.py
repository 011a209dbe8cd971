"""Tests for correlated pairs, co-movement groups and the market factor against full correlation matrices."""

import math
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmart.models.factor import compute_factor_loadings
from barmart.operators import correlation
from barmart.operators.components import connected_components
from barmart.operators.correlation import SearchConfig
from barmart.queries import market
from barmart.queries.inputs import read_staged_bars
from barmart.tables import STAGED_BARS
from tests.brute_force import series_by_year
from tests.comparing import collect_sorted_rows
from tests.samples import make_staged_bars, write_tables


@pytest.fixture(scope="module")
def linked_folder(tmp_path_factory):
    """Write staged bars with a known correlation structure.

    Includes a cluster of near-duplicate series, a long chain of correlated series, independent series,
    a constant series and a series with too few returns.
    """
    rng = np.random.default_rng(5)
    common_factor, basis_x, basis_y = rng.normal(size=(3, 130))
    cluster = [common_factor + rng.normal(size=130) * 0.1 for _ in range(50)] + [
        common_factor
    ] * 5
    chain = [
        math.cos(0.3 * step) * basis_x + math.sin(0.3 * step) * basis_y
        for step in range(15)
    ]
    return_series = [
        *cluster,
        *chain,
        *rng.normal(size=(40, 130)),
        np.zeros(130),
        common_factor[:50],
    ]
    instrument_ids = (rng.permutation(len(return_series)) * 2**33 - 7).tolist()
    bars = [
        bar
        for instrument_id, returns in zip(instrument_ids, return_series, strict=True)
        for bar in make_staged_bars(
            instrument_id, (100 * np.cumprod(1 + returns / 100)).tolist()
        )
    ]
    return write_tables(tmp_path_factory.mktemp("linked"), {STAGED_BARS: bars})


def compute_expected_pairs(folder):
    return {
        (year, instrument_a, instrument_b): coefficient
        for year, returns in series_by_year(folder).items()
        for instrument_a, column in returns.corr().items()
        for instrument_b, coefficient in column.items()
        if instrument_a < instrument_b and coefficient >= 0.9
    }


def compute_expected_groups(folder):
    groups = {
        (year, instrument_id): {instrument_id}
        for year, returns in series_by_year(folder).items()
        for instrument_id in returns
    }
    for year, instrument_a, instrument_b in compute_expected_pairs(folder):
        merged = groups[year, instrument_a] | groups[year, instrument_b]
        groups.update({(year, member): merged for member in merged})
    return sorted(
        (year, instrument_id, min(group), len(group))
        for (year, instrument_id), group in groups.items()
    )


def assert_expected_pairs(actual_df, folder):
    rows = actual_df.collect()
    expected = compute_expected_pairs(folder)
    assert len(rows) == len(expected)
    assert {tuple(row[:3]): row.correlation for row in rows} == pytest.approx(
        expected, abs=1e-12
    )


def test_correlated_pairs_match_brute_force(spark, any_folder):
    assert_expected_pairs(market.approx_correlated_pairs(spark, any_folder), any_folder)


def test_comovement_groups_match_brute_force(spark, any_folder):
    groups = market.comovement_groups(spark, any_folder)
    assert collect_sorted_rows(groups, *groups.columns) == compute_expected_groups(
        any_folder
    )


def test_queries_find_clusters_and_chains(spark, linked_folder):
    assert_expected_pairs(
        market.approx_correlated_pairs(spark, linked_folder), linked_folder
    )
    groups = market.comovement_groups(spark, linked_folder)
    assert collect_sorted_rows(groups, *groups.columns) == compute_expected_groups(
        linked_folder
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(block_size=12), SearchConfig(0.9, 1e-12, 4, 12)], ids=repr
)
def test_tiling_and_hashing_do_not_change_the_result(spark, linked_folder, search):
    series = correlation.build_yearly_series(read_staged_bars(spark, linked_folder))
    assert_expected_pairs(
        correlation.find_correlated_pairs(series, search), linked_folder
    )
    groups = correlation.find_comovement_groups(series, search)
    assert collect_sorted_rows(groups, *groups.columns) == compute_expected_groups(
        linked_folder
    )
    assert collect_sorted_rows(
        groups.select("group_size").distinct(), "group_size"
    ) == [(1,), (15,), (55,)]


def test_miss_rate_near_threshold_is_zero_for_exact_search_and_as_configured_for_lsh(
    spark,
):
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(
        rng.normal(size=(600, 20, 2)) + rng.exponential(size=(600, 1, 1))
    )[0]
    vectors = planes @ [[1, 0.9001], [0, math.sqrt(1 - 0.9001**2)]]
    rows = [(2024, i, vectors[i // 2, :, i % 2].tobytes()) for i in range(1200)]
    series = spark.createDataFrame(
        rows, "year int, instrument_id bigint, vector binary"
    )

    def count_missed_pairs(search):
        pairs = correlation.find_correlated_pairs(series, search)
        return 600 - pairs.filter("instrument_a div 2 = instrument_b div 2").count()

    assert count_missed_pairs(SearchConfig()) == 0
    assert 25 < count_missed_pairs(SearchConfig(miss_chance=0.1)) < 85


def make_unit_vectors_df(spark, returns):
    vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    rows = [
        (2024, instrument_id, vector.tobytes())
        for instrument_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "year int, instrument_id bigint, vector binary")


def test_lsh_shuffles_vectors_only_for_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(300, 250)) + rng.normal(size=250)
    near_duplicates = base_vectors[:20] + rng.normal(size=(20, 250)) * 0.1
    search_tiles_spy = Mock(wraps=correlation._search_tiles)
    monkeypatch.setattr(correlation, "_search_tiles", search_tiles_spy)

    series = make_unit_vectors_df(spark, np.vstack([base_vectors, near_duplicates]))
    pairs = correlation.find_correlated_pairs(
        series, SearchConfig(miss_chance=1e-6, block_size=50)
    )

    assert collect_sorted_rows(pairs, "instrument_a", "instrument_b") == [
        (i, 300 + i) for i in range(20)
    ]
    assert search_tiles_spy.call_args.args[0].count() == 40


def test_arrow_batch_size_is_bounded_regardless_of_tiles_per_task(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    series = make_unit_vectors_df(
        spark, np.tile(np.random.default_rng(3).normal(size=(450, 250)), (2, 1))
    )
    map_in_arrow = type(series).mapInArrow

    def check_batch_size(batch):
        assert batch.nbytes < 64 * 2200
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(series), "mapInArrow", map_with_size_check)
    groups = correlation.find_comovement_groups(series, SearchConfig(block_size=400))
    assert collect_sorted_rows(groups, "instrument_id", "group_id") == [
        (i, i % 450) for i in range(900)
    ]
    pairs = correlation.find_correlated_pairs(series, SearchConfig(block_size=900))
    assert collect_sorted_rows(pairs, "instrument_a", "instrument_b") == [
        (i, i + 450) for i in range(450)
    ]


def test_connected_components_of_long_chain_are_computed_per_graph(spark):
    chain = spark.range(3000).select(
        F.lit(1).alias("graph"), F.col("id").alias("a"), F.expr("id + 1 AS b")
    )
    pairs = chain.filter("a % 2 = 0").withColumn("graph", F.lit(2))
    labels = connected_components(chain.union(pairs), "graph")
    sizes = labels.groupBy("graph").agg(
        F.count("*").alias("nodes"), F.count_distinct("component").alias("n")
    )
    assert collect_sorted_rows(sizes, "graph", "nodes", "n") == [
        (1, 3001, 1),
        (2, 3000, 1500),
    ]


@pytest.mark.parametrize("min_returns", [100, 5])
def test_factor_loadings_match_eigendecomposition(spark, any_folder, min_returns):
    expected = {}
    for year, returns in series_by_year(any_folder, min_returns).items():
        if returns.shape[1] >= 3:
            eigenvalues, eigenvectors = np.linalg.eigh(returns.corr())
            loadings = (
                eigenvectors[:, -1]
                * math.sqrt(eigenvalues[-1])
                * np.sign(eigenvectors[:, -1].sum())
            )
            for instrument_id, loading in zip(returns, loadings, strict=True):
                expected[year, instrument_id] = pytest.approx(
                    (loading, np.mean(loadings**2)), abs=1e-8
                )
    series = correlation.build_yearly_series(
        read_staged_bars(spark, any_folder), min_returns
    ).repartition(3)
    assert {
        row[:2]: row[2:] for row in compute_factor_loadings(series).collect()
    } == expected
