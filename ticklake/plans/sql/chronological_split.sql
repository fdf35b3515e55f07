-- First round-half-even(0.8 n) rows of each close series are train, the rest test.
WITH clean AS (
    -- @clean_daily
),
s AS (
    SELECT symbol, trade_date,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS row_index,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM clean WHERE close IS NOT NULL
)
SELECT symbol, trade_date, CAST(row_index AS BIGINT) AS row_index,
       CASE WHEN row_index < round_even(0.8 * n, 0) THEN 'train' ELSE 'test' END AS part
FROM s
