"""DuckDB SQL equivalents of the landing queries."""

from barmart.queries.inputs_sql import (
    DATED_CANDLES_CTE,
    REQUESTED_CANDLES_CTE,
    TRADE_DATE,
    OHLCV_COLUMNS,
)
from barmart.tables import PRICE_COLUMNS

_JSON_PRICES = ", ".join(
    f"if(json_type(item, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),"
    f" try_cast(item ->> '{name}' AS DOUBLE), NULL) AS {name}"
    for name in PRICE_COLUMNS
)
DECODED_RESPONSES = f"""
WITH parsed AS (
    SELECT response_id, ticker, if(json_valid(body), body, 'null')::JSON AS document,
           json_extract(document, '$[*]') AS items,
           json_type(document) = 'ARRAY'
               AND [1 FOR item IN items IF coalesce(json_type(item), '') <> 'OBJECT'] = [] AS readable
    FROM (SELECT DISTINCT * FROM candle_responses)
), elements AS (
    SELECT response_id, generate_subscripts(items, 1) AS position, ticker, readable, unnest(items) AS item
    FROM parsed WHERE readable
    UNION ALL
    SELECT response_id, 0, ticker, readable, NULL FROM parsed WHERE NOT readable
)
SELECT response_id, position::INT AS position, ticker, readable,
       if(json_type(item, '$.begin') = 'VARCHAR', item ->> 'begin', NULL) AS "begin", {_JSON_PRICES},
       if(json_type(item, '$.volume') LIKE '%BIGINT', try_cast(item ->> 'volume' AS BIGINT), NULL) AS volume
FROM elements
"""

_CSV_PRICES = ", ".join(
    f"nullif(try_cast(cell[{index}] AS DOUBLE), 'NaN') AS {name}"
    for index, name in enumerate(PRICE_COLUMNS, 3)
)
NUMBERED_CSV_CANDLES = rf"""
WITH cut AS (
    SELECT file_id, line_no, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM candle_csv_lines WHERE line_no <> 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS cells FROM cut
), judged AS (
    SELECT file_id, line_no, line_text,
           CASE WHEN len(fields) = 7 AND array_to_string(fields, ',') = line_text
                 AND list_bool_and([regexp_full_match(price, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                    FOR price IN cells[3:6]])
                 AND (cells[7] = '' OR regexp_full_match(cells[7], '[+-]?\d+')
                                       AND try_cast(cells[7] AS BIGINT) IS NOT NULL)
                THEN cells END AS cell
    FROM unquoted
)
SELECT file_id, line_no, nullif(cell[1], '') AS ticker, nullif(cell[2], '') AS "begin", {_CSV_PRICES},
       try_cast(cell[7] AS BIGINT) AS volume, if(cell IS NULL, line_text, NULL) AS bad_line
FROM judged
"""
DECODED_CSV_LINES = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_CSV_CANDLES})"

COMBINED_FEEDS = f"""
WITH {DATED_CANDLES_CTE}, feeds AS (
    SELECT 'table' AS feed, ticker, trade_date, {OHLCV_COLUMNS} FROM dated
    UNION ALL SELECT 'json', ticker, {TRADE_DATE}, {OHLCV_COLUMNS} FROM ({DECODED_RESPONSES})
    UNION ALL SELECT 'csv', ticker, {TRADE_DATE}, {OHLCV_COLUMNS} FROM ({DECODED_CSV_LINES})
)
FROM feeds WHERE trade_date IS NOT NULL
"""

CANDLES_AS_RAW_ROWS = f"""
WITH {DATED_CANDLES_CTE}
SELECT DISTINCT candle_id, 'main' AS source, ticker, trade_date, {OHLCV_COLUMNS}, fetched_at AS ingested_at,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN trade_date IS NULL THEN 'bad_date' END AS problem
FROM dated
"""

REQUESTED_CANDLES = f"WITH {REQUESTED_CANDLES_CTE} SELECT candle_id, load_id, ticker, trade_date, close FROM requested"

LOAD_COUNTS = f"""
WITH {REQUESTED_CANDLES_CTE}
SELECT load_id, ticker, count(DISTINCT candle_id) AS fetched_rows,
       sum(fetched_rows) OVER (PARTITION BY load_id)::BIGINT AS load_rows
FROM entries LEFT JOIN candles USING (load_id, ticker)
GROUP BY load_id, ticker
"""

LOAD_OUTCOMES = f"""
WITH {REQUESTED_CANDLES_CTE}, counted AS (
    SELECT load_id,
           (SELECT count(*) FROM entries WHERE load_id = r.load_id) AS listed,
           (SELECT count(*) FROM requested WHERE load_id = r.load_id) AS wanted,
           count(DISTINCT candle_id) AS landed_rows,
           count(DISTINCT candle_id) FILTER (trade_date IS NULL) AS undatable_rows
    FROM load_requests r LEFT JOIN dated USING (load_id) GROUP BY r.load_id
)
SELECT load_id,
       CASE WHEN listed = 0 THEN 'no_tickers' WHEN undatable_rows > 0 THEN 'rolled_back'
            WHEN wanted = 0 THEN 'no_data' ELSE 'applied' END AS status,
       landed_rows, undatable_rows, if(status = 'applied', wanted, 0) AS affected_rows
FROM counted
"""

UPSERT_ACTIONS = f"""
WITH {DATED_CANDLES_CTE}, winners AS (
    FROM storable
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, candle_id DESC) = 1
), held AS (
    SELECT ticker, trade_date, ({OHLCV_COLUMNS}) AS old_values, close AS old_close, volume AS old_volume
    FROM raw_bars_daily WHERE source = 'main'
)
SELECT ticker, trade_date,
       CASE WHEN held.ticker IS NULL THEN 'insert'
            WHEN old_values IS DISTINCT FROM ({OHLCV_COLUMNS}) THEN 'update' ELSE 'unchanged' END AS action,
       {OHLCV_COLUMNS}, old_close, old_volume
FROM winners LEFT JOIN held USING (ticker, trade_date)
"""

BAR_VERSIONS = f"""
WITH {DATED_CANDLES_CTE}, starts AS (
    SELECT *, row_number() OVER delivery AS number, count(*) OVER (PARTITION BY ticker, trade_date) AS total
    FROM (SELECT DISTINCT * FROM storable)
    WINDOW delivery AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, candle_id)
    QUALIFY number = 1 OR ({OHLCV_COLUMNS}) IS DISTINCT FROM lag(({OHLCV_COLUMNS})) OVER delivery
)
SELECT ticker, trade_date, row_number() OVER later::INT AS version, {OHLCV_COLUMNS},
       fetched_at AS valid_from, lead(fetched_at) OVER later AS valid_to,
       coalesce(lead(number) OVER later, total + 1) - number AS deliveries
FROM starts WINDOW later AS (PARTITION BY ticker, trade_date ORDER BY number)
"""
