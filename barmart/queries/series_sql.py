"""DuckDB SQL equivalents of the time series queries."""

from barmart.queries.inputs_sql import HISTORY_WINDOW, STAGED_METRICS_CTE


def _bar_metrics_sql(columns: str) -> str:
    return f"WITH {STAGED_METRICS_CTE} SELECT instrument_id, trade_date, {columns} FROM metrics"


DAILY_RETURNS = _bar_metrics_sql("close, prev_close, return, log_return")
CUMULATIVE_RETURNS = _bar_metrics_sql("close, first_close, cumulative_return")
ROLLING_VOLATILITY = _bar_metrics_sql("volatility_20, volatility_50")
MOVING_AVERAGES = _bar_metrics_sql("close, ma_20, ma_50")
VOLUME_RATIOS = _bar_metrics_sql("volume, avg_volume_20, volume_ratio_20")
DRAWDOWNS = _bar_metrics_sql("close, rolling_max_close, drawdown")

EWMA_VOLATILITY = f"""
WITH {STAGED_METRICS_CTE}
SELECT instrument_id, trade_date,
       sqrt(list_reduce(list(return * return) FILTER (return IS NOT NULL) OVER history,
                        lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_volatility
FROM metrics {HISTORY_WINDOW}
"""

PERIOD_BARS = """
SELECT instrument_id, period, date_trunc(period, trade_date)::DATE AS period_start,
       first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM stg_bars_daily) GROUP BY ALL
"""

FILLED_CLOSES = f"""
WITH grid AS (
    SELECT instrument_id, trade_date
    FROM (SELECT instrument_id, min(trade_date) AS since, max(trade_date) AS until
          FROM stg_bars_daily GROUP BY ALL)
    JOIN (SELECT DISTINCT trade_date FROM stg_bars_daily) ON trade_date BETWEEN since AND until
), marked AS (
    SELECT instrument_id, trade_date, bar.instrument_id IS NOT NULL AS has_bar, close AS own_close
    FROM grid LEFT JOIN stg_bars_daily bar USING (instrument_id, trade_date)
)
SELECT instrument_id, trade_date, has_bar, last_value(own_close IGNORE NULLS) OVER history AS close,
       max(trade_date) FILTER (own_close IS NOT NULL) OVER history AS close_date
FROM marked {HISTORY_WINDOW}
"""

CROSSINGS = f"""
WITH {STAGED_METRICS_CTE}, lines AS (
    SELECT *, fast - slow > 1e-9 * abs(slow) AS above FROM (
        SELECT instrument_id, trade_date, 'close_ma20' AS signal, close AS fast, ma_20 AS slow FROM metrics
        UNION ALL SELECT instrument_id, trade_date, 'ma20_ma50', ma_20, ma_50 FROM metrics
    )
)
SELECT instrument_id, trade_date, signal, if(above, 'up', 'down') AS direction, fast, slow FROM lines
QUALIFY above <> lag(above) OVER (PARTITION BY instrument_id, signal ORDER BY trade_date)
"""

DRAWDOWN_EPISODES = f"""
WITH positive AS (FROM stg_bars_daily WHERE close > 0), highs AS (
    FROM positive {HISTORY_WINDOW} QUALIFY close = max(close) OVER history
), peaks AS (
    SELECT instrument_id, trade_date AS peak_date, close AS peak_close,
           lead(trade_date) OVER history AS recovery_date
    FROM highs {HISTORY_WINDOW}
)
SELECT instrument_id, peak_date, peak_close, first(trade_date ORDER BY close, trade_date) AS trough_date,
       min(close / peak_close - 1) AS depth, count(*) AS bars, recovery_date
FROM peaks JOIN positive USING (instrument_id)
WHERE trade_date > peak_date AND trade_date < coalesce(recovery_date, 'infinity')
GROUP BY ALL
"""
