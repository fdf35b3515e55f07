-- Count, mean, extremes and date range of each clean close series.
WITH clean AS (
    -- @clean_daily
)
SELECT symbol, CAST(count(*) AS BIGINT) AS n, avg(close) AS mean, min(close) AS min, max(close) AS max,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM clean WHERE close IS NOT NULL GROUP BY symbol
