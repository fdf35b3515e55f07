-- Clean daily bars cut by lookback from the last session of 2021.
WITH ranges AS (
    SELECT * FROM (
        -- @lookback_windows
    ) WHERE as_of = DATE '2021-12-31'
),
clean AS (
    -- @clean_daily
)
SELECT r.label, c.symbol, c.trade_date,
       CAST(row_number() OVER (PARTITION BY r.label, c.symbol ORDER BY c.trade_date) - 1 AS BIGINT) AS row_index,
       c.open, c.high, c.low, c.close, c.adj_close, c.volume
FROM clean c JOIN ranges r ON c.trade_date BETWEEN r.start AND r."end"
