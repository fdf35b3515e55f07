-- Highest-profit (z, lim) per symbol from the day-by-day sweep; ties to smaller z, then lim.
WITH sweep AS (
    -- @band_sweep
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY profit_pc DESC, z, lim) AS rk FROM sweep
)
SELECT symbol, z, lim, profit_pc, bh_profit_pc FROM r WHERE rk = 1
