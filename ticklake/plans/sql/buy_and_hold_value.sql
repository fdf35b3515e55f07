-- Value, profit and profit percentage of 100 shares bought at each symbol's first clean close.
WITH clean AS (
    -- @clean_daily
),
c AS (
    SELECT symbol, trade_date, close,
           100.0 * first_value(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS cost
    FROM clean WHERE close IS NOT NULL
)
SELECT symbol, trade_date, 100.0 * close AS value, 100.0 * close - cost AS profit,
       100.0 * (100.0 * close - cost) / cost AS profit_pc
FROM c
