"""DuckDB SQL equivalents of the market queries that can be expressed in SQL."""

from barmart.queries.inputs_sql import VALID_RETURNS_CTE, YEAR

MARKET_BREADTH = f"""
WITH {VALID_RETURNS_CTE}
SELECT trade_date, count(*) FILTER (return > 0) AS advancers, count(*) FILTER (return < 0) AS decliners,
       count(*) FILTER (return = 0) AS unchanged, avg(return) AS mean_return, median(return) AS median_return,
       100 * product(1 + mean_return) OVER (ORDER BY trade_date) AS index_level
FROM usable GROUP BY trade_date
"""

MARKET_BETAS = f"""
WITH {VALID_RETURNS_CTE}, paired AS (
    SELECT instrument_id, {YEAR} AS year, return,
           avg(return) OVER (PARTITION BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                             EXCLUDE CURRENT ROW) AS market
    FROM usable QUALIFY market IS NOT NULL
)
SELECT instrument_id, year, count(*) AS paired_days,
       if(stddev_pop(market) < 1e-9, NULL, regr_slope(return, market)) AS beta,
       if(beta IS NULL, NULL, regr_intercept(return, market)) AS alpha,
       if(beta IS NULL OR stddev_pop(return) < 1e-9, NULL, corr(return, market)) AS correlation
FROM paired GROUP BY instrument_id, year HAVING paired_days >= 20
"""

RETURNS_AROUND_SPIKES = f"""
WITH {VALID_RETURNS_CTE}, spikes AS (
    SELECT instrument_id, bar_number AS spike_number FROM metrics
    WINDOW frame AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY sum(volume) OVER frame > 0
        AND volume::HUGEINT * count(volume) OVER frame >= 3 * sum(volume) OVER frame
)
SELECT (bar_number - spike_number)::INT AS bar_offset, count(*) AS observations, avg(return) AS mean_return,
       avg(abs(return)) AS mean_abs_return
FROM spikes JOIN usable USING (instrument_id) WHERE bar_offset BETWEEN -5 AND 10 GROUP BY ALL
"""
