"""DuckDB SQL for the final results of the streaming queries."""

from barmart.queries.inputs_sql import (
    DATED_CANDLES_CTE,
    METRIC_COLUMNS,
    TICKER_NOT_BLANK,
    TICKER_METRICS_CTE,
    RAW_DEDUP_CLAUSE,
    STAGED_METRICS_CTE,
    OHLCV_COLUMNS,
    build_metrics_cte,
)

NEWEST_RAW_BARS = f"""
WITH {DATED_CANDLES_CTE}, rivals AS (
    SELECT 'main' AS source, ticker, trade_date, {OHLCV_COLUMNS}, fetched_at AS ingested_at, candle_id FROM storable
    UNION ALL BY NAME FROM raw_bars_daily
)
SELECT * EXCLUDE (candle_id) FROM rivals
QUALIFY row_number() OVER (
    PARTITION BY source, ticker, trade_date ORDER BY ingested_at DESC, candle_id DESC NULLS LAST) = 1
"""

DISTINCT_CANDLES = "SELECT DISTINCT * FROM candles"

REGISTERED_INSTRUMENTS = f"""
WITH seen AS (
    SELECT ticker, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM candles WHERE {TICKER_NOT_BLANK} GROUP BY ticker
), listed AS (
    SELECT *, instrument_id AS given_id, instrument_id IS NULL AS is_new
    FROM stg_instruments FULL JOIN seen USING (ticker)
)
SELECT ticker,
       coalesce(given_id, coalesce(max(given_id) OVER (), 0)
                          + row_number() OVER (PARTITION BY is_new ORDER BY ticker)) AS instrument_id,
       coalesce(exchange, 'MAIN') AS exchange, coalesce(currency, 'RUB') AS currency, is_new,
       first_fetched_at, last_fetched_at
FROM listed
"""

HOURLY_FEED_QUALITY = f"""
WITH {DATED_CANDLES_CTE}
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (({TICKER_NOT_BLANK}) IS NOT TRUE) AS no_ticker, count(*) FILTER (trade_date IS NULL) AS bad_date,
       count(*) FILTER (open + high + low + close + volume IS NULL) AS missing_value,
       count(*) FILTER (high < low) AS bad_high_low, count(*) FILTER (volume <= 0) AS bad_volume
FROM dated GROUP BY ALL
"""

RAW_METRICS = f"""
WITH winners AS (FROM raw_bars_daily WHERE {TICKER_NOT_BLANK} {RAW_DEDUP_CLAUSE}), {build_metrics_cte("winners", "ticker")}
SELECT ticker, trade_date, close, {METRIC_COLUMNS} FROM metrics
"""

LATEST_DRAWDOWNS = f"""
WITH {STAGED_METRICS_CTE}
SELECT instrument_id, bar_number AS bars, trade_date AS last_date, close, first_close, rolling_max_close,
       drawdown, cumulative_return
FROM metrics QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id)
"""

EXTREME_MOVE_ALERTS = f"""
WITH {TICKER_METRICS_CTE} SELECT ticker, trade_date, prev_close, close, return FROM named WHERE abs(return) > 0.05
"""
