-- Clean closes followed by 52 sessions of drift forecast with 95% bands.
WITH
-- @calendar_to_2031
,
clean AS (
    -- @clean_daily
),
c AS (
    SELECT symbol, trade_date, close, close - lag(close) OVER w AS d, row_number() OVER w - 1 AS i
    FROM clean WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
ends AS (
    SELECT symbol, max(trade_date) AS last_date, arg_max(close, i) AS last_close, max(i) AS last_i,
           avg(d) AS m, stddev_samp(d) AS s
    FROM c GROUP BY symbol HAVING count(d) >= 2
)
SELECT symbol, trade_date AS ts, CAST(i AS BIGINT) AS row_index, 'actual' AS kind, close AS value,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM c
UNION ALL
SELECT e.symbol, s.date, CAST(e.last_i + k.k AS BIGINT), 'forecast', e.last_close + k.k * e.m,
       e.last_close + k.k * e.m - 1.959964 * e.s * sqrt(k.k), e.last_close + k.k * e.m + 1.959964 * e.s * sqrt(k.k)
FROM ends e JOIN eq_cal l ON l.date = e.last_date CROSS JOIN range(1, 53) k(k)
JOIN eq_sessions s ON s.day_no = l.day_no + k.k
