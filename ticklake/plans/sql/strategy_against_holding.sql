-- The z = 1, lim = 1 band ledger beside buy-and-hold rescaled to the ledger's cost, with close and bands.
WITH ledger AS (
    -- @band_ledger
),
one AS (
    SELECT *, first_value(close) OVER (PARTITION BY symbol ORDER BY i) AS first_close FROM ledger
    WHERE z = 1.0 AND lim = 1.0
)
SELECT symbol, trade_date, close, lower, upper, value - cost AS strategy_profit,
       100 * close - 100 * first_close AS bh_profit
FROM one
