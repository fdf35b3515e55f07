-- 1 when the close is flat or up on the previous session, else 0; 0 on a symbol's first row.
WITH clean AS (
    -- @clean_daily
)
SELECT symbol, trade_date,
       CAST(coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) >= 0, false) AS INTEGER) AS label
FROM clean WHERE close IS NOT NULL
