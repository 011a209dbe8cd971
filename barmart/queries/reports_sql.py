"""DuckDB SQL equivalents of the report queries."""

from barmart.queries.inputs_sql import TICKER_METRICS_CTE, STAGED_METRICS_CTE, YEAR
from barmart.queries.jobs_sql import LOADED_STAGING, YEARLY_TRADING
from barmart.queries.quality_sql import (
    RAW_ANOMALIES,
    RAW_COVERAGE,
    RAW_DUPLICATES,
    RAW_NULL_COUNTS,
)


def _top_n_sql(
    order_by: str, columns: str, limit: int = 10, condition: str = "true"
) -> str:
    return f"""
WITH {TICKER_METRICS_CTE}
SELECT row_number() OVER (ORDER BY {order_by}, ticker, trade_date)::INT AS position,
       ticker, trade_date, {columns}
FROM named WHERE {condition} QUALIFY position <= {limit}
"""


def _bottom_n_with_and_without_nulls_sql(
    metric: str, columns: str, limit: int = 10
) -> str:
    order_by = f"{metric} NULLS FIRST"
    return f"""
SELECT false AS drop_nulls, * FROM ({_top_n_sql(order_by, columns, limit)})
UNION ALL SELECT true, * FROM ({_top_n_sql(order_by, columns, limit, f"{metric} IS NOT NULL")})
"""


def _yearly_mean_sql(metric: str, alias: str) -> str:
    return f"""
WITH {TICKER_METRICS_CTE}
SELECT ticker, {YEAR} AS year, avg({metric}) AS {alias} FROM named GROUP BY ALL ORDER BY year, ticker
"""


WORST_RETURNS = _bottom_n_with_and_without_nulls_sql(
    "return", "100 * return AS return_pct"
)
BEST_RETURNS = _top_n_sql("return DESC NULLS LAST", "100 * return AS return_pct")
DEEPEST_DRAWDOWNS = _bottom_n_with_and_without_nulls_sql("drawdown", "drawdown")
LARGEST_DRAWDOWNS = _bottom_n_with_and_without_nulls_sql(
    "drawdown", "close, drawdown", 20
)
VOLUME_SPIKES = _top_n_sql(
    "round(volume_ratio_20, 9) DESC NULLS LAST", "volume_ratio_20"
)
ABOVE_AVERAGE = _top_n_sql(
    "trade_date DESC", "close, ma_20", condition="close - ma_20 > 1e-9 * abs(ma_20)"
)
YEARLY_MEAN_RETURN = _yearly_mean_sql("return", "avg_return")
YEARLY_MEAN_VOLATILITY = _yearly_mean_sql("volatility_20", "avg_volatility")

MOVE_COUNTS = f"""
WITH {TICKER_METRICS_CTE}
SELECT sum((change > 0.02)::INT)::BIGINT AS days_above_2pct,
       sum((change < -0.02)::INT)::BIGINT AS days_below_minus2pct,
       sum((abs(change) > 0.05)::INT)::BIGINT AS extreme_moves
FROM (SELECT coalesce(return, 0) AS change FROM named)
"""

REPORT_LINES = f"""
SELECT 'above_ma20' AS report, ticker, trade_date::TEXT AS period, ma_20 AS value, close
FROM ({ABOVE_AVERAGE})
UNION ALL SELECT 'best_returns', ticker, trade_date::TEXT, return_pct, NULL FROM ({BEST_RETURNS})
UNION ALL SELECT 'volume_spikes', ticker, trade_date::TEXT, volume_ratio_20, NULL FROM ({VOLUME_SPIKES})
UNION ALL SELECT 'worst_returns', ticker, trade_date::TEXT, return_pct, NULL
          FROM ({WORST_RETURNS}) WHERE NOT drop_nulls
UNION ALL SELECT 'deepest_drawdowns', ticker, trade_date::TEXT, drawdown, NULL
          FROM ({DEEPEST_DRAWDOWNS}) WHERE NOT drop_nulls
UNION ALL SELECT 'largest_drawdowns', ticker, trade_date::TEXT, drawdown, close
          FROM ({LARGEST_DRAWDOWNS}) WHERE NOT drop_nulls
UNION ALL SELECT 'yearly_avg_return', *, NULL FROM ({YEARLY_MEAN_RETURN})
UNION ALL SELECT 'yearly_avg_volatility', *, NULL FROM ({YEARLY_MEAN_VOLATILITY})
UNION ALL SELECT figure, 'ALL', 'ALL', amount, NULL
          FROM ({MOVE_COUNTS}) UNPIVOT INCLUDE NULLS (amount FOR figure IN (COLUMNS(*)))
"""

DAILY_MOVERS = f"""
WITH {TICKER_METRICS_CTE}
SELECT trade_date, if(return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(return) DESC, ticker)::INT AS position,
       ticker, return
FROM named WHERE return <> 0 QUALIFY position <= 10
"""

COMPOUND_RETURNS = f"""
WITH years AS (
    SELECT ticker, {YEAR} AS year, arg_min(close, trade_date) AS start_close,
           arg_max(close, trade_date) AS end_close
    FROM stg_bars_daily JOIN stg_instruments USING (instrument_id) WHERE close > 0 GROUP BY ALL
), based AS (
    SELECT ticker, year,
           coalesce(lag(end_close) OVER (PARTITION BY ticker ORDER BY year), start_close) AS base_close,
           end_close, end_close / base_close - 1 AS year_return
    FROM years
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY year_return DESC) AS year_rank FROM based
"""

RISK_SUMMARY = f"""
WITH {TICKER_METRICS_CTE}, whole AS (
    SELECT ticker, count(return) AS return_days, avg(return) AS mean_return,
           stddev_pop(return) * sqrt(252) AS annual_volatility,
           list_sort(list(return))[:(return_days + 19) // 20] AS tail, min(drawdown) AS max_drawdown
    FROM named GROUP BY ticker HAVING return_days > 0
)
SELECT ticker, return_days, mean_return, annual_volatility, tail[-1] AS value_at_risk,
       list_avg(tail) AS expected_shortfall, max_drawdown
FROM whole
"""

LATEST_SNAPSHOT = f"""
WITH {STAGED_METRICS_CTE}, latest AS (
    SELECT *, max(close) OVER one_year AS high_52w, min(close) OVER one_year AS low_52w FROM metrics
    WINDOW one_year AS (PARTITION BY instrument_id ORDER BY trade_date RANGE INTERVAL 364 DAYS PRECEDING)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id)
)
SELECT ticker, trade_date, ((SELECT max(trade_date) FROM stg_bars_daily) - trade_date)::INT AS days_behind,
       close, return, ma_20, volatility_20, drawdown, high_52w, low_52w
FROM stg_instruments LEFT JOIN latest USING (instrument_id)
"""

DASHBOARD_SERIES = f"""
WITH {TICKER_METRICS_CTE}
SELECT ticker, trade_date, close, return, cumulative_return, volatility_20, volatility_50, drawdown,
       volume_ratio_20
FROM named
"""

DASHBOARD_TOTALS = f"""
WITH {TICKER_METRICS_CTE}
SELECT if(grouping(name) = 1, 'market', 'ticker') AS scope, coalesce(name, 'ALL') AS ticker,
       coalesce(month, year, 'ALL') AS period, count(DISTINCT instrument_id) AS instruments, count(*) AS bars,
       sum(volume)::BIGINT AS total_volume, avg(return) AS avg_return,
       count(*) FILTER (abs(return) > 0.05) AS extreme_moves
FROM (SELECT instrument_id, volume, return, ticker AS name, {YEAR} AS year,
             left(trade_date::TEXT, 7) AS month FROM named)
GROUP BY ROLLUP (name), ROLLUP (year, month) HAVING bars > 0
"""

_EXPORT_VERSION_TOTALS = f"""
SELECT output_name, ticker, count(*) AS row_count, sum(term)::DOUBLE AS control_total
FROM (
    SELECT report AS output_name, ticker, value AS term FROM ({REPORT_LINES}) WHERE report NOT LIKE 'days_%'
    UNION ALL SELECT 'raw_duplicates', ticker, duplicate_count FROM ({RAW_DUPLICATES})
    UNION ALL SELECT 'raw_null_counts', 'ALL', null_volume FROM ({RAW_NULL_COUNTS})
    UNION ALL SELECT 'raw_anomalies', 'ALL', bad_volume FROM ({RAW_ANOMALIES})
    UNION ALL SELECT 'raw_coverage', ticker, total_rows FROM ({RAW_COVERAGE})
    UNION ALL SELECT 'table_sql', 'ALL', traded_value FROM ({YEARLY_TRADING})
    UNION ALL SELECT 'dashboard_feed', ticker, volume_ratio_20 FROM ({DASHBOARD_SERIES})
)
GROUP BY ALL
"""
EXPORT_CONTROL_TOTALS = f"""
WITH restaged AS MATERIALIZED ({LOADED_STAGING})
SELECT 1 AS edition, * FROM ({_EXPORT_VERSION_TOTALS})
UNION ALL
SELECT 2, * FROM (
    WITH stg_bars_daily AS (SELECT * EXCLUDE (ticker, exchange, currency) FROM restaged),
         stg_instruments AS (SELECT DISTINCT instrument_id, ticker, exchange, currency FROM restaged)
    {_EXPORT_VERSION_TOTALS}
)
"""
