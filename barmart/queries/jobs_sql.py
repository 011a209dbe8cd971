"""DuckDB SQL equivalents of the warehouse job queries."""

from barmart.queries.inputs_sql import (
    METRIC_COLUMNS,
    TICKER_NOT_BLANK,
    TICKER_METRICS_CTE,
    RAW_DEDUP_CLAUSE,
    REQUESTED_CANDLES_CTE,
    TRADE_DATE,
    OHLCV_COLUMNS,
    YEAR,
    build_metrics_cte,
)
from barmart.queries.landing_sql import DECODED_RESPONSES, NUMBERED_CSV_CANDLES

_UPSERTED = "FROM loaded UNION ALL FROM raw_bars_daily ANTI JOIN loaded USING (source, ticker, trade_date)"
_LOADED_CTE = f"""{REQUESTED_CANDLES_CTE}, loaded AS (
    SELECT 'main' AS source, ticker, trade_date, {OHLCV_COLUMNS}, fetched_at AS ingested_at
    FROM requested WHERE load_id NOT IN (SELECT load_id FROM dated WHERE trade_date IS NULL)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, candle_id DESC) = 1
), upserted AS ({_UPSERTED})"""


def _build_staging_cte(raw_table: str) -> str:
    """Build the `instruments` and `staged` CTEs: the staging layer after upserting `raw_table` into `earlier`."""
    return f"""winners AS (
    SELECT ticker, trade_date, {OHLCV_COLUMNS} FROM {raw_table} WHERE {TICKER_NOT_BLANK} {RAW_DEDUP_CLAUSE}
), taken AS (
    SELECT coalesce(max(instrument_id), 0)
    FROM (SELECT instrument_id FROM stg_instruments UNION SELECT instrument_id FROM stg_bars_daily)
), instruments AS (
    SELECT instrument_id, ticker, exchange, currency, false AS is_new FROM stg_instruments
    UNION ALL
    SELECT (FROM taken) + row_number() OVER (ORDER BY ticker), ticker, 'MAIN', 'RUB', true
    FROM (SELECT ticker FROM winners EXCEPT SELECT ticker FROM stg_instruments)
), earlier AS (
    SELECT ticker, trade_date, {OHLCV_COLUMNS} FROM stg_bars_daily JOIN stg_instruments USING (instrument_id)
), staged AS (
    FROM (FROM winners UNION ALL FROM earlier ANTI JOIN winners USING (ticker, trade_date))
    JOIN instruments USING (ticker)
)"""


LOADED_RAW_BARS = f"WITH {_LOADED_CTE} FROM upserted"

RAW_BARS_FROM_RESPONSES = f"""
WITH records AS (
    SELECT *, {TRADE_DATE} AS trade_date
    FROM ({DECODED_RESPONSES}) NATURAL JOIN (SELECT DISTINCT response_id, fetched_at FROM candle_responses)
), loaded AS (
    SELECT DISTINCT ON (ticker, trade_date)
           'main' AS source, ticker, trade_date, {OHLCV_COLUMNS}, fetched_at AS ingested_at
    FROM records ANTI JOIN (FROM records WHERE trade_date IS NULL) USING (response_id)
    ORDER BY fetched_at DESC, response_id DESC, position DESC
)
{_UPSERTED}
"""

RAW_BARS_FROM_CSV_LINES = f"""
WITH records AS (
    SELECT *, {TRADE_DATE} AS trade_date FROM ({NUMBERED_CSV_CANDLES}) WHERE bad_line IS NULL
), loaded AS (
    SELECT DISTINCT ON (ticker, trade_date)
           'main' AS source, ticker, trade_date, {OHLCV_COLUMNS}, TIMESTAMPTZ '2026-03-17 00:00:00+00' AS ingested_at
    FROM records ANTI JOIN (FROM records WHERE trade_date IS NULL) USING (file_id)
    WHERE ticker IS NOT NULL ORDER BY file_id DESC, line_no DESC
)
{_UPSERTED}
"""

EXTENDED_INSTRUMENTS = f"""
SELECT ticker, instrument_id, exchange, currency, created_at, false AS is_new FROM stg_instruments
UNION ALL
SELECT ticker,
       (SELECT coalesce(max(instrument_id), 0) FROM stg_instruments) + row_number() OVER (ORDER BY ticker),
       'MAIN', 'RUB', TIMESTAMPTZ '2026-03-17 00:00:00+00', true
FROM (SELECT ticker FROM raw_bars_daily WHERE {TICKER_NOT_BLANK} EXCEPT SELECT ticker FROM stg_instruments)
ORDER BY ticker
"""

RESOLVED_RAW_BARS = f"""
SELECT instrument_id, trade_date, source, {OHLCV_COLUMNS} FROM raw_bars_daily JOIN stg_instruments USING (ticker)
"""

LOADED_STAGING = f"""
WITH {_build_staging_cte("raw_bars_daily")}
SELECT ticker, trade_date, instrument_id, exchange, currency, {OHLCV_COLUMNS} FROM staged
"""

MARKET_DATA_MART = f"WITH {TICKER_METRICS_CTE} SELECT instrument_id, trade_date, {OHLCV_COLUMNS}, prev_close FROM named"

METRICS_MART = f"WITH {TICKER_METRICS_CTE} SELECT instrument_id, trade_date, close, {METRIC_COLUMNS} FROM named"

MART_SUMMARY = """
SELECT count(*) AS mart_data_rows, mart_data_rows AS mart_metrics_rows,
       min(trade_date) AS min_date, max(trade_date) AS max_date
FROM stg_bars_daily SEMI JOIN stg_instruments USING (instrument_id)
"""

REFRESHED_METRICS = f"""
WITH {_build_staging_cte("raw_bars_daily")}, {build_metrics_cte("staged")}, changes AS (
    SELECT ticker, min(trade_date) AS changed_from FROM (FROM winners EXCEPT FROM earlier) GROUP BY ticker
)
SELECT ticker, trade_date, changed_from, close, {METRIC_COLUMNS}
FROM metrics JOIN changes USING (ticker) WHERE trade_date >= changed_from
"""

REBUILT_METRICS = f"""
WITH {_LOADED_CTE}, {build_metrics_cte("loaded", "ticker")}
SELECT ticker, trade_date, dense_rank() OVER (ORDER BY ticker) AS instrument_id, close, {METRIC_COLUMNS} FROM metrics
"""

INCREMENTAL_METRICS = f"""
WITH {_LOADED_CTE}, {_build_staging_cte("upserted")}, {build_metrics_cte("staged")}
SELECT ticker, trade_date, instrument_id, is_new, close, {METRIC_COLUMNS} FROM metrics
"""

ROWS_PER_LAYER = f"""
WITH {_LOADED_CTE}, {_build_staging_cte("upserted")}
SELECT ticker, (SELECT count(*) FROM upserted WHERE ticker = instruments.ticker) AS raw_rows,
       count(trade_date) AS staged_rows, staged_rows AS data_rows, staged_rows AS metrics_rows,
       max(trade_date) AS last_date, last(close ORDER BY trade_date) AS last_close,
       sum(volume)::BIGINT AS total_volume
FROM instruments LEFT JOIN staged USING (ticker) GROUP BY instruments.ticker
"""

_CREATED = {
    "raw_bars_daily": "FROM raw_bars_daily",
    "stg_instruments": "FROM stg_instruments",
    "stg_bars_daily": "FROM stg_bars_daily",
    "mart_market_data": f"{MARKET_DATA_MART} WHERE false",
    "mart_market_metrics": f"{METRICS_MART} WHERE false",
}
CREATED_COLUMNS = "UNION ALL".join(f"""
SELECT '{name}' AS table_name, column_name, row_number() OVER ()::INT AS position,
       lower(replace(split_part(column_type, ' ', 1), 'VARCHAR', 'STRING')) AS column_type,
       (SELECT count(*) FROM ({query})) AS row_count
FROM (DESCRIBE {query})
""" for name, query in _CREATED.items())

COUNTS_AROUND_DROP = """
SELECT 'load_requests' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM load_requests
UNION ALL SELECT 'raw_bars_daily', count(*), NULL FROM raw_bars_daily
UNION ALL SELECT 'stg_instruments', count(*), NULL FROM stg_instruments
UNION ALL SELECT 'stg_bars_daily', count(*), NULL FROM stg_bars_daily
UNION ALL SELECT unnest(['mart_market_data', 'mart_market_metrics']), NULL, NULL
"""

YEARLY_TRADING = f"""
SELECT exchange, currency, {YEAR} AS year, count(DISTINCT instrument_id) AS instruments, count(*) AS bars,
       sum(volume)::BIGINT AS total_volume,
       sum(close * volume) FILTER (close > 0 AND volume > 0) AS traded_value
FROM stg_bars_daily JOIN stg_instruments USING (instrument_id) GROUP BY ALL
"""
