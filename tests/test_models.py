"""Test models against NumPy reference implementations, synthetic ground truth and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barmart.models import (
    anomalies,
    clusters,
    extreme_moves,
    forecast,
    histories,
    regimes,
)
from barmart.queries import market
from barmart.queries.inputs import read_staged_bars
from barmart.tables import STAGED_BARS
from tests.brute_force import KEY, load_bars_with_returns, returns_by_instrument
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import day, make_dataframe, make_staged_bars


def to_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def test_clipped_return_stats_match_numpy_reference(spark, any_folder):
    expected = {}
    for instrument_id, returns in returns_by_instrument(any_folder, "return").items():
        inliers, seen_sizes = list(returns), set()
        while len(inliers) not in seen_sizes:
            seen_sizes.add(len(inliers))
            mean, stddev = np.mean(inliers), np.std(inliers)
            inliers = [
                value for value in inliers if abs(value - mean) <= 3.5 * stddev + 1e-9
            ]
        stats = (
            len(inliers),
            len(returns) - len(inliers),
            len(seen_sizes) - 1,
            mean,
            stddev,
        )
        expected[instrument_id] = pytest.approx(stats, abs=1e-12)
    assert {
        row[0]: row[1:]
        for row in market.clipped_return_stats(spark, any_folder).collect()
    } == expected


def garch_loss_and_forecast(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    loss = 0
    for value in returns:
        loss = loss + value**2 / variance + np.log(variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


@pytest.mark.parametrize("min_returns", [250, 2])
def test_garch_fit_is_at_least_as_good_as_grid_search(spark, any_folder, min_returns):
    grid = (
        np.array([(alpha, beta) for alpha in range(50) for beta in range(50 - alpha)]).T
        * 0.02
    )
    usable_returns = returns_by_instrument(any_folder, "usable")
    fits = histories.fit_garch_models(
        read_staged_bars(spark, any_folder), min_returns
    ).collect()
    eligible_ids = [
        candidate_id
        for candidate_id, series in usable_returns.items()
        if len(series) >= min_returns and series.any()
    ]
    assert sorted(fit.instrument_id for fit in fits) == eligible_ids
    for instrument_id, num_days, alpha, beta, *loss_and_forecast in fits:
        returns = usable_returns[instrument_id]
        assert (
            num_days == len(returns) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        )
        assert loss_and_forecast == pytest.approx(
            garch_loss_and_forecast(returns, alpha, beta), rel=1e-9
        )
        assert (
            loss_and_forecast[0]
            <= np.min(garch_loss_and_forecast(returns, *grid)[0]) + 1e-9
        )


def test_volatility_forecast_matches_ordinary_least_squares(spark, realistic_folder):
    rows = []
    for instrument_id, bars in (
        load_bars_with_returns(realistic_folder).dropna(subset="usable").groupby(KEY[0])
    ):
        returns = bars["usable"].to_numpy()
        dates = list(bars["trade_date"])
        for end in range(50, len(returns) + 1):
            has_full_horizon = end + 20 <= len(returns)
            label_and_date = (
                (returns[end : end + 20].std(), dates[end + 19])
                if has_full_horizon
                else (np.nan, date.max)
            )
            features = (1, returns[end - 20 : end].std(), returns[end - 50 : end].std())
            rows.append((instrument_id, dates[end - 1], features, *label_and_date))
    examples = pd.DataFrame(rows, columns=[*KEY, "features", "actual", "known_on"])
    training = examples[examples["known_on"] < market.TRAINING_CUTOFF]
    weights = np.linalg.lstsq(np.stack(training["features"]), training["actual"])[0]
    held_out = examples[examples["trade_date"] >= market.TRAINING_CUTOFF].reset_index(
        drop=True
    )
    expected = held_out[[*KEY, "actual"]].assign(
        forecast=np.stack(held_out["features"]) @ weights
    )

    actual = to_pandas(market.volatility_forecast(spark, realistic_folder), *KEY)
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-11)


@pytest.mark.parametrize(
    ("closes", "cutoff"),
    [([5.0] * 130, 110), ([100.0, 101.0] * 65, 110), (range(100, 230), 60)],
)
def test_forecast_is_null_when_regression_is_underdetermined(spark, closes, cutoff):
    bars = make_dataframe(spark, STAGED_BARS, make_staged_bars(1, map(float, closes)))
    assert set(
        collect_sorted_rows(forecast.train_and_forecast(bars, day(cutoff)), "forecast")
    ) == {(None,)}


def test_extreme_move_classifier_auc_and_calibration_on_held_out_data(
    spark, realistic_folder
):
    bars = load_bars_with_returns(realistic_folder)
    bars = bars[
        (bars.groupby(KEY[0]).cumcount() >= 20)
        & (bars["trade_date"] >= market.TRAINING_CUTOFF)
    ]
    examples = bars.dropna(subset="usable").reset_index(drop=True)
    predictions = to_pandas(
        market.extreme_move_classifier(spark, realistic_folder), *KEY
    )
    is_extreme = predictions["is_extreme"]
    assert predictions[KEY].equals(examples[KEY]) and is_extreme.equals(
        examples["usable"].abs() > 0.05
    )

    auc = (
        predictions["probability"].rank()[is_extreme].mean()
        - (is_extreme.sum() + 1) / 2
    ) / (~is_extreme).sum()
    assert auc > 0.75
    assert predictions["probability"].mean() == pytest.approx(
        is_extreme.mean(), rel=0.3
    )


def test_extreme_move_probability_has_no_lookahead_bias(spark, realistic_folder):
    bars = read_staged_bars(spark, realistic_folder)
    last_day = date(2025, 10, 1)
    price_factor = F.when(F.col("trade_date") == last_day, 1.04).otherwise(1)
    perturbed_bars = bars.where(F.col("trade_date") <= last_day).withColumns(
        {"close": F.col("close") * price_factor, "high": F.col("high") * price_factor}
    )
    original_predictions, perturbed_predictions = (
        extreme_moves.train_and_predict(df, market.TRAINING_CUTOFF).where(
            F.col("trade_date") == last_day
        )
        for df in (bars, perturbed_bars)
    )
    assert_same_rows(
        perturbed_predictions.drop("is_extreme"),
        original_predictions.drop("is_extreme"),
    )


@pytest.mark.parametrize("cutoff", [day(-900), day(20)])
def test_probabilities_are_valid_with_little_training_data(
    spark, awkward_folder, cutoff
):
    predictions = extreme_moves.train_and_predict(
        read_staged_bars(spark, awkward_folder), cutoff
    )
    assert {
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(predictions, "probability")
    } == {True}


def test_risk_clusters_are_compact_ordered_and_deterministic(
    spark, realistic_folder, configure
):
    clustered = market.risk_clusters(spark, realistic_folder)
    result = to_pandas(clustered, "instrument_id").set_index("instrument_id")

    bars = load_bars_with_returns(realistic_folder).set_index("instrument_id")
    traded_bars = bars[(bars["close"] > 0) & (bars["volume"] > 0)]
    returns = bars["usable"].groupby(level=0)
    profiles = pd.DataFrame(
        {
            "volatility": returns.std(ddof=0)[returns.count() >= 50],
            "liquidity": np.log(traded_bars["close"] * traded_bars["volume"])
            .groupby(level=0)
            .mean(),
        }
    ).dropna()
    pd.testing.assert_frame_equal(result[profiles.columns], profiles, rtol=1e-10)

    scaled_features = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled_features.groupby(result["cluster"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["volatility"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result["cluster"]).all()
    assert squared_distances.min(axis=1).sum() <= 0.5 * scaled_features.size

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(market.risk_clusters(spark, realistic_folder), clustered)


@pytest.mark.parametrize(
    "volatilities", [[0.1], [0.1] * 6, [0.3, 0.1, 0.3], [0.1] * 50 + [0.2, 0.21, 9.0]]
)
def test_few_distinct_profiles_each_get_a_cluster(spark, volatilities):
    rows = [
        (instrument_id, volatility, 0.7)
        for instrument_id, volatility in enumerate(volatilities)
    ]
    profiles = spark.createDataFrame(
        rows, "instrument_id bigint, volatility double, liquidity double"
    )
    assignments = set(
        collect_sorted_rows(
            clusters.cluster_profiles(profiles), "cluster", "volatility"
        )
    )
    assert assignments == set(enumerate(sorted(set(volatilities))))


def test_every_bar_is_scored_and_ranked(spark, any_folder):
    scores = to_pandas(market.bar_anomaly_scores(spark, any_folder), "rank")
    assert list(scores["rank"]) == list(
        range(1, read_staged_bars(spark, any_folder).count() + 1)
    )
    assert (
        np.isfinite(scores["score"]).all() and scores["score"].is_monotonic_decreasing
    )


def test_injected_anomalies_that_pass_rule_based_checks_rank_first(spark):
    rng = np.random.default_rng(1)
    bars = {}
    for instrument_id, volatility in enumerate([0.002, 0.01, 0.05]):
        for day_number, close in enumerate(
            (100 * np.exp(np.cumsum(rng.normal(0, volatility, 300)))).tolist()
        ):
            range_factor = 1 + volatility * rng.uniform(0.5, 1.5)
            volume = int(rng.lognormal(10, 0.3))
            bars[instrument_id, day(day_number)] = [
                close,
                close * range_factor,
                close / range_factor,
                close,
                volume,
            ]
    # Inject a move that would be normal for the most volatile instrument, a misplaced decimal and a unit error.
    bars[0, day(299)][:4] = [price * 1.05 for price in bars[0, day(299)][:4]]
    bars[1, day(100)][1] *= 10
    bars[2, day(200)][4] *= 1000

    scores = anomalies.score_anomalies(
        make_dataframe(spark, STAGED_BARS, [(*key, *bar) for key, bar in bars.items()])
    )
    assert collect_sorted_rows(scores.where("rank <= 3"), *KEY, "main_cause") == [
        (0, day(299), "return"),
        (1, day(100), "range"),
        (2, day(200), "volume"),
    ]


def test_valid_bar_after_bad_price_is_not_anomalous(spark):
    closes = 100 * np.exp(np.cumsum(np.random.default_rng(1).normal(0, 0.01, 200)))
    closes[[49, 99]] *= [10, 0.1]
    scores = anomalies.score_anomalies(
        make_dataframe(spark, STAGED_BARS, make_staged_bars(1, closes.tolist()))
    )
    assert collect_sorted_rows(scores.where("score > 10"), "trade_date") == [
        (day(50),),
        (day(100),),
    ]


def test_every_trading_day_gets_a_regime(spark, any_folder):
    daily_regimes = to_pandas(market.market_regimes(spark, any_folder), "trade_date")
    assert list(daily_regimes["trade_date"]) == sorted(
        set(load_bars_with_returns(any_folder)["trade_date"])
    )
    assert daily_regimes["turbulent_probability"].between(0, 1).all()
    assert list(daily_regimes["phase"]) == list(
        (daily_regimes["regime"] != daily_regimes["regime"].shift()).cumsum()
    )


def test_regimes_detect_injected_turbulence_and_ignore_volatile_new_instruments(spark):
    rng = np.random.default_rng(2)
    is_turbulent = (np.arange(400) >= 100) & (np.arange(400) < 170)

    def simulate_closes(volatilities):
        return (100 * np.exp(np.cumsum(rng.normal(0, volatilities)))).tolist()

    bars = [
        bar
        for instrument_id in range(12)
        for bar in make_staged_bars(
            instrument_id, simulate_closes(np.where(is_turbulent, 0.02, 0.01))
        )
    ]
    bars += [
        bar
        for instrument_id in range(20, 26)
        for bar in make_staged_bars(
            instrument_id, simulate_closes([0.08] * 100), first_day=301
        )
    ]
    daily_regimes = to_pandas(
        regimes.label_regimes(
            regimes.compute_daily_turbulence(make_dataframe(spark, STAGED_BARS, bars))
        ),
        KEY[1],
    )
    assert ((daily_regimes["regime"] == "turbulent") == is_turbulent).mean() > 0.98
    assert daily_regimes["phase"].max() == 3


@pytest.mark.parametrize("closes", [[1.0], [1.0] * 5, [1.0, 1.1, 1.0]])
def test_regime_probabilities_are_valid_for_small_inputs(spark, closes):
    daily_regimes = regimes.label_regimes(
        regimes.compute_daily_turbulence(
            make_dataframe(spark, STAGED_BARS, make_staged_bars(1, closes))
        )
    )
    assert daily_regimes.where("turbulent_probability BETWEEN 0 AND 1").count() == len(
        closes
    )


@pytest.mark.parametrize(
    "query",
    [market.volatility_forecast, market.extreme_move_classifier, market.risk_clusters],
)
def test_models_return_no_rows_for_empty_input(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
