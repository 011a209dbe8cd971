"""DuckDB SQL equivalents of the data quality queries."""

from barmart import tables
from barmart.queries.inputs_sql import (
    DATED_CANDLES_CTE,
    HISTORY_WINDOW,
    TICKER_NOT_BLANK,
    RAW_DEDUP_CLAUSE,
    OHLCV_COLUMNS,
)

_BARS_WITH_INSTRUMENTS = "stg_bars_daily JOIN stg_instruments USING (instrument_id)"
_COVERAGE_AGGS = (
    "min(trade_date) AS min_date, max(trade_date) AS max_date, count(*) AS total_rows"
)
_NULL_CHECKS = {f"null_{name}": f"{name} IS NULL" for name in tables.VALUES}
_RULES = {
    "blank_ticker": f"NOT {TICKER_NOT_BLANK}",
    "null_value": " OR ".join(_NULL_CHECKS.values()),
    "bad_high_low": "high < low",
    "open_outside_range": "open NOT BETWEEN low AND high",
    "close_outside_range": "close NOT BETWEEN low AND high",
    "bad_volume": "volume <= 0",
}


def _violation_counts_sql(*rule_names: str) -> str:
    return ", ".join(
        f"sum((({(_NULL_CHECKS | _RULES)[name]}) IS TRUE)::INT)::BIGINT AS {name}"
        for name in rule_names
    )


_REQUIRED_COLUMNS = [
    ("candles", "dated", "ticker trade_date"),
    ("raw_bars_daily", "raw_bars_daily", "source ticker trade_date ingested_at"),
    (
        "stg_instruments",
        "stg_instruments",
        "instrument_id ticker exchange currency created_at",
    ),
    ("stg_bars_daily", "stg_bars_daily", "instrument_id trade_date"),
]
_REQUIRED_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', count(*), count(*) - count({column}) FROM {relation}"
    for table, relation, columns in _REQUIRED_COLUMNS
    for column in columns.split()
)
REQUIRED_NULLS = f"""
WITH {DATED_CANDLES_CTE}, counted (table_name, column_name, total_rows, null_rows) AS ({_REQUIRED_COUNTS})
SELECT *, max(null_rows) OVER (PARTITION BY table_name) = 0 AS table_passes FROM counted
"""

KEY_COLLISIONS = f"""
WITH {DATED_CANDLES_CTE}
SELECT ticker, trade_date, count(*) AS batch_rows, count(DISTINCT source) AS stored_rows
FROM storable LEFT JOIN (FROM raw_bars_daily WHERE source = 'main') USING (ticker, trade_date)
GROUP BY ALL HAVING batch_rows + stored_rows > 1
"""

ORPHAN_BARS = (
    "SELECT * FROM stg_bars_daily ANTI JOIN stg_instruments USING (instrument_id)"
)

RAW_DUPLICATES = """
SELECT ticker, trade_date, count(*) AS duplicate_count FROM raw_bars_daily
GROUP BY ALL HAVING duplicate_count > 1
"""

RAW_NULL_COUNTS = f"SELECT {_violation_counts_sql(*_NULL_CHECKS)} FROM raw_bars_daily"

RAW_ANOMALIES = (
    f"SELECT {_violation_counts_sql('bad_high_low', 'bad_volume')} FROM raw_bars_daily"
)

RAW_COVERAGE = (
    f"SELECT ticker, {_COVERAGE_AGGS} FROM raw_bars_daily GROUP BY ALL ORDER BY ticker"
)

RAW_AUDIT = f"""
SELECT 'coverage' AS check_name, ticker, min_date, max_date, total_rows AS row_count FROM ({RAW_COVERAGE})
UNION ALL
SELECT 'duplicate', ticker, trade_date, trade_date, duplicate_count FROM ({RAW_DUPLICATES})
UNION ALL
SELECT figure, NULL, NULL, NULL, amount
FROM (SELECT {_violation_counts_sql(*_NULL_CHECKS, "bad_high_low", "bad_volume")} FROM raw_bars_daily)
UNPIVOT INCLUDE NULLS (amount FOR figure IN (COLUMNS(*)))
"""

RAW_GAPS = f"""
WITH sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number FROM raw_bars_daily GROUP BY 1
), absent AS (
    SELECT ticker, trade_date, number - row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS gap
    FROM ({RAW_COVERAGE}) JOIN sessions ON trade_date BETWEEN min_date AND max_date
    ANTI JOIN raw_bars_daily USING (ticker, trade_date)
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_sessions
FROM absent GROUP BY ticker, gap
"""

REFETCH_RANGES = rf"""
WITH marked AS (
    SELECT *, coalesce(gap_start - lag(gap_end) OVER (PARTITION BY ticker ORDER BY gap_start), 0) > 30 AS far
    FROM ({RAW_GAPS})
), grouped AS (SELECT *, sum(far::INT) OVER (PARTITION BY ticker ORDER BY gap_start) AS request FROM marked)
SELECT ticker, min(gap_start) AS start_date, max(gap_end) AS end_date, count(*) AS gaps,
       sum(missing_sessions)::BIGINT AS missing_sessions,
       ticker = upper(ticker) AND NOT regexp_matches(ticker, '^$|,|^[\s\pZ]|[\s\pZ]$') AS requestable
FROM grouped GROUP BY ticker, request
"""

_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in tables.VALUES
)
SOURCE_DISAGREEMENTS = f"""
SELECT ticker, trade_date, count(*) AS sources, concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields,
       min(close) AS min_close, max(close) AS max_close,
       last(source ORDER BY ingested_at, source) AS winning_source
FROM raw_bars_daily GROUP BY ticker, trade_date HAVING differing_fields <> ''
"""

TICKER_VARIANTS = """
SELECT ticker,
       translate(trim(ticker, ' ' || chr(9) || chr(160)),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_ticker,
       count(*) OVER (PARTITION BY normal_ticker) AS spellings, total_rows, instrument_id
FROM (SELECT ticker, count(*) AS total_rows FROM raw_bars_daily GROUP BY ticker)
LEFT JOIN stg_instruments USING (ticker)
QUALIFY spellings > 1
"""

_REASONS = ", ".join(f"if({rule}, '{name}', NULL)" for name, rule in _RULES.items())
SUSPECT_BARS = f"""
SELECT source, ticker, trade_date, {OHLCV_COLUMNS}, concat_ws(',', {_REASONS}) AS reasons
FROM raw_bars_daily WHERE reasons <> ''
"""

INSTRUMENT_LIST = (
    "SELECT * EXCLUDE (instrument_id) FROM stg_instruments ORDER BY ticker"
)

STAGING_COVERAGE = f"SELECT ticker, {_COVERAGE_AGGS} FROM {_BARS_WITH_INSTRUMENTS} GROUP BY ALL ORDER BY ticker"

STAGING_NULL_COUNTS = f"SELECT ticker, {_violation_counts_sql(*_NULL_CHECKS)} FROM {_BARS_WITH_INSTRUMENTS} GROUP BY ALL ORDER BY ticker"

STAGING_ANOMALIES = f"""
SELECT ticker, {_violation_counts_sql("bad_high_low", "open_outside_range", "close_outside_range", "bad_volume")}
FROM {_BARS_WITH_INSTRUMENTS} GROUP BY ALL ORDER BY ticker
"""

STAGING_DUPLICATES = f"""
SELECT *, count(*) AS cnt FROM (
    SELECT 'stored' AS checked, ticker, trade_date FROM {_BARS_WITH_INSTRUMENTS}
    UNION ALL
    SELECT 'incoming', ticker, trade_date FROM raw_bars_daily SEMI JOIN stg_instruments USING (ticker)
) GROUP BY ALL HAVING cnt > 1 ORDER BY ticker, trade_date, checked
"""

LAYER_RECONCILIATION = f"""
WITH sides AS (
    (SELECT 'raw' AS side, ticker, trade_date, {OHLCV_COLUMNS} FROM raw_bars_daily WHERE {TICKER_NOT_BLANK} {RAW_DEDUP_CLAUSE})
    UNION ALL SELECT 'staged', ticker, trade_date, {OHLCV_COLUMNS} FROM {_BARS_WITH_INSTRUMENTS}
), days AS (
    SELECT ticker, trade_date,
           CASE WHEN count(*) = 1 THEN min(side) WHEN count(DISTINCT ({OHLCV_COLUMNS})) = 1 THEN 'same'
                ELSE 'other' END AS state
    FROM sides GROUP BY ticker, trade_date
)
SELECT ticker, count(*) FILTER (state = 'same') AS matching, count(*) FILTER (state = 'other') AS differing,
       count(*) FILTER (state = 'raw') AS raw_only, count(*) FILTER (state = 'staged') AS staged_only,
       min(trade_date) FILTER (state <> 'same') AS first_difference
FROM days GROUP BY ticker
"""

STALE_RUNS = f"""
WITH islands AS (
    SELECT *, row_number() OVER history
              - row_number() OVER (PARTITION BY instrument_id, close ORDER BY trade_date) AS island
    FROM stg_bars_daily {HISTORY_WINDOW}
)
SELECT instrument_id, min(trade_date) AS start_date, max(trade_date) AS end_date, close, count(*) AS bars,
       count(*) FILTER (volume > 0) AS traded_bars
FROM islands WHERE close IS NOT NULL GROUP BY instrument_id, close, island HAVING bars >= 5
"""

_ADJACENT_CLOSES_CTE = f"""around AS (
    SELECT *, lag(close) OVER history AS prev_close, lag(close, 2) OVER history AS older,
           lead(close) OVER history AS later
    FROM stg_bars_daily WHERE close > 0 {HISTORY_WINDOW}
)"""
PRICE_JUMPS = f"""
WITH {_ADJACENT_CLOSES_CTE}
SELECT instrument_id, trade_date, prev_close, close, close / prev_close AS ratio,
       CASE WHEN close < 2 * older AND older < 2 * close THEN 'rebound'
            WHEN later IS NULL THEN 'unconfirmed'
            WHEN later < 2 * prev_close AND prev_close < 2 * later THEN 'spike' ELSE 'shift' END AS kind
FROM around WHERE greatest(close, prev_close) >= 2 * least(close, prev_close)
"""

ADJUSTED_CLOSES = f"""
WITH sides AS (
    SELECT *, list(close) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
           list(close) OVER (history ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS later,
           [(greatest(x, close) >= 1.8 * least(x, close))::INT FOR x IN earlier] AS behind,
           [(greatest(x, close) >= 1.8 * least(x, close))::INT FOR x IN later] AS ahead
    FROM stg_bars_daily WHERE close > 0 {HISTORY_WINDOW}
), sound AS (
    SELECT instrument_id, trade_date, close AS price, lag(close) OVER history AS prev_price,
           lead(close) OVER history AS next_price
    FROM sides
    WHERE (behind[-1] + ahead[1] = 2 AND list_avg(behind) > 0.5 AND list_avg(ahead) > 0.5) IS NOT TRUE
    {HISTORY_WINDOW}
), jumps AS (
    SELECT *, abs(ln(price / prev_price)) AS jump FROM sound
    WHERE greatest(price, prev_price) >= 1.8 * least(price, prev_price)
      AND abs(ln(next_price / price)) < abs(ln(next_price / prev_price))
), splits AS (
    SELECT instrument_id, trade_date, pow(coalesce((
        SELECT arg_min(usual, abs(jump - ln(usual)))
        FROM unnest([1.5, 2, 2.5, 3, 4, 5, 10, 20, 50, 100, 1000]::DOUBLE[]) ratios(usual)
        WHERE abs(jump - ln(usual)) < 0.12
    ), round_even(exp(jump), 0)), sign(price - prev_price)) AS ratio
    FROM jumps
), scaled AS (
    SELECT *, (
        SELECT coalesce(product(ratio), 1) FROM splits
        WHERE instrument_id = bar.instrument_id AND trade_date > bar.trade_date
    ) AS adjustment
    FROM stg_bars_daily bar
)
SELECT instrument_id, trade_date, close, adjustment, price * adjustment AS adjusted_close
FROM scaled LEFT JOIN sound USING (instrument_id, trade_date)
"""
