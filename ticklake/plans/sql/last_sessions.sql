-- The 252 latest rows of each close series, re-indexed from 0 oldest first.
WITH clean AS (
    -- @clean_daily
),
r AS (
    SELECT symbol, trade_date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS from_end,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM clean WHERE close IS NOT NULL
)
SELECT symbol, trade_date, CAST(least(n, 252) - from_end AS INTEGER) AS row_index, close
FROM r WHERE from_end <= 252
