-- First and second differences of each clean close series.
WITH clean AS (
    -- @clean_daily
),
d1 AS (
    SELECT symbol, trade_date, close,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS d1
    FROM clean WHERE close IS NOT NULL
)
SELECT symbol, trade_date, close, d1, d1 - lag(d1) OVER (PARTITION BY symbol ORDER BY trade_date) AS d2
FROM d1
