"""Every query that has a SQL form returns what DuckDB computes from it."""

from functools import partial

import pytest

from barmart.queries import (
    jobs,
    jobs_sql,
    landing,
    landing_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from barmart.runtime import run_concurrently
from tests.comparing import assert_same_rows, run_sql

QUERY_SQL_PAIRS = [
    (landing.candle_scan_json, landing_sql.DECODED_RESPONSES),
    (landing.candle_scan_csv, landing_sql.DECODED_CSV_LINES),
    (landing.union_batches, landing_sql.COMBINED_FEEDS),
    (landing.candles_to_bars, landing_sql.CANDLES_AS_RAW_ROWS),
    (landing.request_filter, landing_sql.REQUESTED_CANDLES),
    (landing.load_counts, landing_sql.LOAD_COUNTS),
    (landing.load_outcomes, landing_sql.LOAD_OUTCOMES),
    (landing.raw_upsert_changes, landing_sql.UPSERT_ACTIONS),
    (landing.candle_revisions, landing_sql.BAR_VERSIONS),
    (jobs.raw_load, jobs_sql.LOADED_RAW_BARS),
    (jobs.response_load, jobs_sql.RAW_BARS_FROM_RESPONSES),
    (jobs.csv_feed_load, jobs_sql.RAW_BARS_FROM_CSV_LINES),
    (jobs.instrument_insert, jobs_sql.EXTENDED_INSTRUMENTS),
    (jobs.resolve_instrument_id, jobs_sql.RESOLVED_RAW_BARS),
    (jobs.staging_load, jobs_sql.LOADED_STAGING),
    (jobs.mart_market_data, jobs_sql.MARKET_DATA_MART),
    (jobs.mart_rebuild, jobs_sql.METRICS_MART),
    (jobs.mart_validation, jobs_sql.MART_SUMMARY),
    (jobs.mart_partial_refresh, jobs_sql.REFRESHED_METRICS),
    (jobs.full_rebuild, jobs_sql.REBUILT_METRICS),
    (jobs.incremental_load, jobs_sql.INCREMENTAL_METRICS),
    (jobs.load_restart, jobs_sql.ROWS_PER_LAYER),
    (jobs.create_tables, jobs_sql.CREATED_COLUMNS),
    (jobs.drop_tables, jobs_sql.COUNTS_AROUND_DROP),
    (jobs.table_sql, jobs_sql.YEARLY_TRADING),
    (quality.check_not_null, quality_sql.REQUIRED_NULLS),
    (quality.check_unique_key, quality_sql.KEY_COLLISIONS),
    (quality.check_foreign_key, quality_sql.ORPHAN_BARS),
    (quality.raw_checks, quality_sql.RAW_AUDIT),
    (quality.raw_duplicates, quality_sql.RAW_DUPLICATES),
    (quality.raw_null_counts, quality_sql.RAW_NULL_COUNTS),
    (quality.raw_anomalies, quality_sql.RAW_ANOMALIES),
    (quality.raw_coverage, quality_sql.RAW_COVERAGE),
    (quality.raw_gaps, quality_sql.RAW_GAPS),
    (quality.refetch_requests, quality_sql.REFETCH_RANGES),
    (quality.source_disagreement, quality_sql.SOURCE_DISAGREEMENTS),
    (quality.ticker_variants, quality_sql.TICKER_VARIANTS),
    (quality.bad_bar_quarantine, quality_sql.SUSPECT_BARS),
    (quality.instrument_list, quality_sql.INSTRUMENT_LIST),
    (quality.staging_coverage, quality_sql.STAGING_COVERAGE),
    (quality.staging_null_counts, quality_sql.STAGING_NULL_COUNTS),
    (quality.staging_anomalies, quality_sql.STAGING_ANOMALIES),
    (quality.staging_duplicates, quality_sql.STAGING_DUPLICATES),
    (quality.layer_reconciliation, quality_sql.LAYER_RECONCILIATION),
    (quality.stale_price_runs, quality_sql.STALE_RUNS),
    (quality.price_jumps, quality_sql.PRICE_JUMPS),
    (quality.split_adjusted_closes, quality_sql.ADJUSTED_CLOSES),
    (series.daily_returns, series_sql.DAILY_RETURNS),
    (series.cumulative_return, series_sql.CUMULATIVE_RETURNS),
    (series.rolling_volatility, series_sql.ROLLING_VOLATILITY),
    (series.moving_averages, series_sql.MOVING_AVERAGES),
    (series.volume_ratio_20, series_sql.VOLUME_RATIOS),
    (series.drawdown, series_sql.DRAWDOWNS),
    (series.ewma_volatility, series_sql.EWMA_VOLATILITY),
    (series.period_bars, series_sql.PERIOD_BARS),
    (series.filled_daily_closes, series_sql.FILLED_CLOSES),
    (series.moving_average_crossings, series_sql.CROSSINGS),
    (series.drawdown_episodes, series_sql.DRAWDOWN_EPISODES),
    (reports.analysis_reports, reports_sql.REPORT_LINES),
    (reports.report_export, reports_sql.EXPORT_CONTROL_TOTALS),
    (reports.worst_returns, reports_sql.WORST_RETURNS),
    (reports.best_returns, reports_sql.BEST_RETURNS),
    (reports.deepest_drawdowns, reports_sql.DEEPEST_DRAWDOWNS),
    (reports.largest_drawdowns, reports_sql.LARGEST_DRAWDOWNS),
    (reports.volume_spikes, reports_sql.VOLUME_SPIKES),
    (reports.above_ma20, reports_sql.ABOVE_AVERAGE),
    (reports.daily_top_movers, reports_sql.DAILY_MOVERS),
    (reports.extreme_moves, reports_sql.MOVE_COUNTS),
    (reports.yearly_avg_return, reports_sql.YEARLY_MEAN_RETURN),
    (reports.yearly_avg_volatility, reports_sql.YEARLY_MEAN_VOLATILITY),
    (reports.yearly_compound_return, reports_sql.COMPOUND_RETURNS),
    (reports.instrument_risk_summary, reports_sql.RISK_SUMMARY),
    (reports.latest_snapshot, reports_sql.LATEST_SNAPSHOT),
    (reports.dashboard_feed, reports_sql.DASHBOARD_SERIES),
    (reports.dashboard_rollup, reports_sql.DASHBOARD_TOTALS),
    (market.market_breadth_index, market_sql.MARKET_BREADTH),
    (market.market_beta, market_sql.MARKET_BETAS),
    (market.volume_spike_followup, market_sql.RETURNS_AROUND_SPIKES),
    (streams.stream_raw_upsert, streams_sql.NEWEST_RAW_BARS),
    (streams.stream_deduplicate, streams_sql.DISTINCT_CANDLES),
    (streams.stream_instrument_registry, streams_sql.REGISTERED_INSTRUMENTS),
    (streams.stream_feed_monitor, streams_sql.HOURLY_FEED_QUALITY),
    (streams.stream_mart_refresh, streams_sql.RAW_METRICS),
    (streams.stream_latest_drawdown, streams_sql.LATEST_DRAWDOWNS),
    (streams.stream_extreme_move_alerts, streams_sql.EXTREME_MOVE_ALERTS),
]
ORDERED_QUERIES = {
    jobs.instrument_insert,
    quality.raw_coverage,
    quality.instrument_list,
    quality.staging_coverage,
    quality.staging_null_counts,
    quality.staging_anomalies,
    quality.staging_duplicates,
    reports.yearly_avg_return,
    reports.yearly_avg_volatility,
}


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_its_sql(
    spark, realistic_folder, awkward_folder, empty_folder, query, sql
):
    def compare_on(folder):
        try:
            assert_same_rows(
                query(spark, folder),
                run_sql(folder, sql),
                in_order=query in ORDERED_QUERIES,
            )
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    folders = (realistic_folder, awkward_folder, empty_folder)
    run_concurrently(spark, [partial(compare_on, folder) for folder in folders])
