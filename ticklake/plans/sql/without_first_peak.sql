-- Each close series without its first highest close.
WITH clean AS (
    -- @clean_daily
),
r AS (
    SELECT symbol, trade_date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY close DESC, trade_date) AS rk
    FROM clean WHERE close IS NOT NULL
)
SELECT symbol, trade_date, close FROM r WHERE rk > 1
