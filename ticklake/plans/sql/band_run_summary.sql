-- Cost, final value, profit, fills and days of the z = 1, lim = 1 band rule per symbol, replayed day by day.
WITH ledger AS (
    -- @band_ledger
),
one AS (
    SELECT * FROM ledger WHERE z = 1.0 AND lim = 1.0
)
SELECT symbol, any_value(cost) AS cost, arg_max(value, i) AS final_value, arg_max(value, i) - any_value(cost) AS profit,
       100 * (arg_max(value, i) / any_value(cost) - 1) AS profit_pc,
       CAST(count(*) FILTER (WHERE filled) AS BIGINT) AS fills, CAST(count(*) AS BIGINT) AS days
FROM one GROUP BY symbol
