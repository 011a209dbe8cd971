"""DuckDB common table expressions (CTEs) shared by the SQL versions of the queries."""

from barmart.tables import PRICE_COLUMNS

OHLCV_COLUMNS = "open, high, low, close, volume"
METRIC_COLUMNS = """return, log_return, volatility_20, volatility_50, cumulative_return, ma_20, ma_50,
    avg_volume_20, volume_ratio_20, rolling_max_close, drawdown"""
YEAR = "printf('%04d', year(trade_date))"
TRADE_DATE = r"""if(regexp_matches("begin", '^\d{4}-\d\d-\d\d') AND "begin" NOT LIKE '0000%',
    try_cast(left("begin", 10) AS DATE), NULL)"""

_PRICES_NAN_TO_NULL = ", ".join(
    f"if(isnan({price}), NULL, {price}) AS {price}" for price in PRICE_COLUMNS
)
DATED_CANDLES_CTE = f"""dated AS (
    SELECT candle_id, load_id, ticker, {TRADE_DATE} AS trade_date, {_PRICES_NAN_TO_NULL}, volume, fetched_at
    FROM candles
), storable AS (FROM dated WHERE ticker IS NOT NULL AND trade_date IS NOT NULL)"""

REQUESTED_CANDLES_CTE = rf"""{DATED_CANDLES_CTE}, entries AS (
    SELECT DISTINCT load_id, upper(regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ticker,
           coalesce(start_date, DATE '2010-01-01') AS first_day,
           coalesce(end_date, make_timestamp(epoch_us(requested_at))::DATE) AS last_day
    FROM (SELECT *, unnest(string_split(coalesce(tickers, 'ZORVA'), ',')) AS entry FROM load_requests)
    WHERE ticker <> ''
), requested AS (
    SELECT DISTINCT dated.* FROM dated JOIN entries USING (load_id, ticker)
    WHERE trade_date BETWEEN first_day AND last_day
)"""

RAW_DEDUP_CLAUSE = """QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY ingested_at DESC, source DESC) = 1"""
TICKER_NOT_BLANK = "replace(ticker, ' ', '') <> ''"


def build_metrics_cte(bars_table: str, partition_key: str = "instrument_id") -> str:
    """Build the `metrics` CTE: every row of `bars_table` with mart metrics computed per `partition_key`."""
    return f"""stepped AS (
    SELECT *, lag(close) OVER (PARTITION BY {partition_key} ORDER BY trade_date) AS prev_close,
           (close - prev_close) / nullif(prev_close, 0) AS return
    FROM {bars_table}
), metrics AS (
    SELECT *, ln(nullif(greatest(close / nullif(prev_close, 0), 0), 0)) AS log_return,
           stddev_pop(return) OVER last_20 AS volatility_20, stddev_pop(return) OVER last_50 AS volatility_50,
           avg(close) OVER last_20 AS ma_20, avg(close) OVER last_50 AS ma_50,
           avg(volume) OVER last_20 AS avg_volume_20, volume / nullif(avg_volume_20, 0) AS volume_ratio_20,
           first(close) OVER history AS first_close, close / nullif(first_close, 0) - 1 AS cumulative_return,
           max(close) OVER history AS rolling_max_close, close / nullif(rolling_max_close, 0) - 1 AS drawdown,
           row_number() OVER history AS bar_number
    FROM stepped
    WINDOW history AS (PARTITION BY {partition_key} ORDER BY trade_date),
           last_20 AS (history ROWS 19 PRECEDING), last_50 AS (history ROWS 49 PRECEDING)
)"""


STAGED_METRICS_CTE = build_metrics_cte("stg_bars_daily")
TICKER_METRICS_CTE = f"{STAGED_METRICS_CTE}, named AS (FROM metrics JOIN stg_instruments USING (instrument_id))"
VALID_RETURNS_CTE = (
    f"{STAGED_METRICS_CTE}, usable AS (FROM metrics WHERE return BETWEEN -0.5 AND 0.5)"
)
HISTORY_WINDOW = "WINDOW history AS (PARTITION BY instrument_id ORDER BY trade_date)"
