-- Profit percentage of the day-by-day sweep with lim as rows and z as columns.
WITH sweep AS (
    -- @band_sweep
)
SELECT symbol, lim,
       max(profit_pc) FILTER (WHERE z = 0.5) AS z_0_5, max(profit_pc) FILTER (WHERE z = 1.0) AS z_1,
       max(profit_pc) FILTER (WHERE z = 1.5) AS z_1_5, max(profit_pc) FILTER (WHERE z = 2.0) AS z_2
FROM sweep GROUP BY symbol, lim
