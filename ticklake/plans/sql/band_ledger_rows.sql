-- Daily ledger of the band rule at z = 1 and lim = 1, replayed day by day.
WITH ledger AS (
    -- @band_ledger
)
SELECT symbol, trade_date, shares, cash, triggered, filled, value, value - cost AS eod_profit,
       100 * (value - cost) / cost AS eod_profit_pc
FROM ledger WHERE z = 1.0 AND lim = 1.0
