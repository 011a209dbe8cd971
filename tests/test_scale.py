"""Test scalability properties: shuffles, predicate pushdown, data skew and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barmart import runtime
from barmart.operators import loading, metrics, ordering, revisions
from barmart.operators.market import compute_breadth
from barmart.queries import (
    jobs,
    jobs_sql,
    landing,
    landing_sql,
    market,
    quality,
    reports,
    series,
)
from barmart.queries.inputs import read, read_tables, read_staged_bars
from barmart.tables import CANDLES, LOAD_REQUESTS, MARKET_METRICS, PRICE_COLUMNS
from tests.comparing import assert_same_rows, run_sql
from tests.samples import day, make_load_request, write_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_keys(df):
    """Return the first partitioning key of each hash shuffle in the executed plan."""
    return re.findall(r"- Exchange hashpartitioning\((\w+)", get_final_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        series.rolling_volatility,
        series.ewma_volatility,
        series.period_bars,
        series.moving_average_crossings,
        series.drawdown_episodes,
        quality.stale_price_runs,
        quality.price_jumps,
        quality.split_adjusted_closes,
        market.review_sample,
        market.clipped_return_stats,
        market.garch_volatility,
    ],
)
def test_per_instrument_query_shuffles_once(spark, realistic_folder, query):
    assert get_shuffle_keys(query(spark, realistic_folder)) == ["instrument_id"]


@pytest.mark.parametrize(
    "query",
    [
        reports.worst_returns,
        reports.above_ma20,
        reports.instrument_risk_summary,
        reports.extreme_moves,
    ],
)
def test_non_broadcast_instrument_join_does_not_reshuffle_bars(
    spark, realistic_folder, configure, query
):
    configure(NO_BROADCASTS)
    assert get_shuffle_keys(query(spark, realistic_folder)) == ["instrument_id"] * 2


def test_instrument_filter_is_pushed_down_and_columns_are_pruned(
    spark, realistic_folder
):
    plan = get_final_plan(
        series.drawdown(spark, realistic_folder).filter("instrument_id = 1")
    )
    assert "EqualTo(instrument_id,1)" in plan
    assert (
        "ReadSchema: struct<instrument_id:bigint,trade_date:date,close:double>" in plan
    )


def test_top_n_limits_are_applied_before_shuffle(spark, realistic_folder):
    assert "TakeOrderedAndProject" in get_final_plan(
        reports.best_returns(spark, realistic_folder)
    )
    movers = reports.daily_top_movers(spark, realistic_folder)
    assert re.search("WindowGroupLimit.*Partial", get_final_plan(movers))


def test_metrics_codegen_stays_below_jit_method_size_limit(
    spark, realistic_folder, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    MARKET_METRICS.conform(
        metrics.with_metrics(read_staged_bars(spark, realistic_folder))
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    """Write a skewed dataset in which two thirds of the candles share one load, ticker and day."""
    folder = tmp_path_factory.mktemp("hot")
    spark.range(60_000, numPartitions=8).selectExpr(
        "id AS candle_id",
        "if(id % 3 > 0, 0, id % 50) AS load_id",
        "'ZORVA' AS ticker",
        "string(date_add(DATE '2020-01-01', int(if(id % 3 > 0, 0, id % 999)))) AS begin",
        *(f"double(id div 7) AS {price}" for price in PRICE_COLUMNS),
        "1L AS volume",
        "timestamp_seconds(id div 5000) AS fetched_at",
    ).write.parquet(str(folder / "candles.parquet"))
    return write_tables(
        folder,
        {LOAD_REQUESTS: [make_load_request(load_id, None) for load_id in range(50)]},
    )


def test_skewed_load_is_split_across_partitions_when_requests_are_too_large_to_broadcast(
    spark, configure, hot_folder, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    configure(NO_BROADCASTS | NO_COALESCING)
    candles, requests = read_tables(spark, hot_folder, CANDLES, LOAD_REQUESTS)
    accepted_df = loading.filter_accepted(
        candles, requests, loading.count_landed_candles(candles, requests)
    )
    for joined_df in (landing.request_filter(spark, hot_folder), accepted_df):
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 60_000 / 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (landing.request_filter, landing_sql.REQUESTED_CANDLES),
        (landing.load_outcomes, landing_sql.LOAD_OUTCOMES),
        (jobs.raw_load, jobs_sql.LOADED_RAW_BARS),
    ],
)
def test_results_do_not_depend_on_broadcasts(
    spark, awkward_folder, monkeypatch, query, sql
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    assert_same_rows(query(spark, awkward_folder), run_sql(awkward_folder, sql))


def test_selection_filters_are_pushed_down_to_single_upsert_scan(
    spark, awkward_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    candles = read(spark, awkward_folder, CANDLES)
    selection = loading.Selection.typed("aaa,new", day(1), day(9))
    landed_counts = runtime.materialize(
        loading.count_landed_candles(candles, selection)
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*ReadSchema",
        get_final_plan(loading.filter_accepted(candles, selection, landed_counts)),
    )
    assert "In(ticker, [AAA,NEW])" in pushed_filters
    assert (
        "GreaterThanOrEqual(begin,2024-01-01)" in pushed_filters
        and "LessThan(begin,2024-01-09)" in pushed_filters
    )


def test_bar_versions_match_sql_with_hot_key(spark, configure, hot_folder):
    configure(NO_COALESCING)
    versions = landing.candle_revisions(spark, hot_folder)
    assert_same_rows(versions, run_sql(hot_folder, landing_sql.BAR_VERSIONS))


@pytest.mark.parametrize("hot_deliveries", [0, 5])
def test_bar_versions_do_not_depend_on_partitioning(
    spark, awkward_folder, configure, hot_deliveries
):
    configure(NO_COALESCING | {"spark.sql.shuffle.partitions": "150"})
    versions = revisions.build_bar_versions(
        read(spark, awkward_folder, CANDLES), hot_deliveries
    )
    assert_same_rows(versions, run_sql(awkward_folder, landing_sql.BAR_VERSIONS))


def test_ranks_and_row_numbers_are_correct_across_partitions_with_many_ties(
    spark, configure
):
    configure(NO_COALESCING)
    df = spark.range(5000).selectExpr(
        "id", "int(id % 10 = 0) AS part", "if(id % 2 = 1, 40, id % 97) AS score"
    )
    score_window = Window.partitionBy("part").orderBy(F.desc("score"))
    assert_same_rows(
        ordering.with_descending_rank(df, "part", "score", "id", "place"),
        df.withColumn("place", F.rank().over(score_window).cast("bigint")),
    )
    numbered_df = ordering.with_global_row_number(df, [F.desc("id")], "place")
    assert_same_rows(numbered_df, df.withColumn("place", 5000 - df.id))
    partition_counts = (
        ordering.range_partition_and_sort(df, "part", F.desc("score"), "id")
        .groupBy(ordering.PARTITION_ID_COL)
        .count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 5000 / 5


def test_daily_median_is_exact_with_many_instruments(spark):
    bars = spark.range(160_002).selectExpr(
        "id div 4 AS instrument_id",
        "date_from_unix_date(int(id % 4)) AS trade_date",
        "100D + if(id % 4 > 1, pmod(hash(id), 3), hash(id) / 1e9) AS close",
    )
    expected = (
        metrics.filter_valid_returns(bars)
        .groupBy("trade_date")
        .agg(F.median("return").alias("median_return"))
    )
    assert_same_rows(compute_breadth(bars).select(*expected.columns), expected)


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, configure, size, join):
    configure(NO_BROADCASTS)
    right_df = runtime.broadcast_if_small(spark.range(size), max_rows=10)
    assert join in get_final_plan(spark.range(1000).join(right_df, "id"))


def test_is_small_is_false_for_few_rows_with_large_strings(spark):
    assert not runtime.is_small(
        spark.range(40).selectExpr("repeat('X', 1000000) AS ticker")
    )


def test_checkpoints_use_shared_dir(spark):
    runtime.materialize(spark.range(3))
    assert (
        runtime.get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
