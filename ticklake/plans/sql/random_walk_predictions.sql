-- One-step random-walk-with-drift predictions on each clean close series:
-- previous close plus the mean of earlier differences, and their sample deviation.
WITH clean AS (
    -- @clean_daily
),
d AS (
    SELECT symbol, trade_date, high, low, close,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS diff,
           lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS row_index,
           count(*) OVER (PARTITION BY symbol) AS n_rows
    FROM clean WHERE close IS NOT NULL
),
p AS (
    SELECT *, count(diff) OVER b AS n_before, avg(diff) OVER b AS mean_d, stddev_samp(diff) OVER b AS sd
    FROM d
    WINDOW b AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trade_date, high, low, close, prev, row_index, n_rows,
       CASE WHEN n_before >= 2 THEN prev + mean_d END AS yhat, CASE WHEN n_before >= 2 THEN sd END AS se
FROM p
