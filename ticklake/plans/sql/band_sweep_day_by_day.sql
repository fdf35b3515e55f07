-- The day-by-day band ledger summarised per symbol and (z, lim) against buy-and-hold.
WITH ledger AS (
    -- @band_ledger
),
last_rows AS (
    SELECT symbol, z, lim, max(i) AS last_i, count(*) AS days, count(*) FILTER (WHERE filled) AS fills,
           any_value(cost) AS cost, arg_min(close, i) AS first_close, arg_max(close, i) AS last_close
    FROM ledger GROUP BY symbol, z, lim
)
SELECT r.symbol, r.z, r.lim, r.cost, l.value AS final_value, CAST(100 AS DOUBLE) * (l.value / r.cost - 1) AS profit_pc,
       CAST(r.fills AS BIGINT) AS fills, CAST(r.days AS BIGINT) AS days,
       CAST(100 AS DOUBLE) * (r.last_close / r.first_close - 1) AS bh_profit_pc,
       l.value / r.cost - 1 > r.last_close / r.first_close - 1 AS beats
FROM last_rows r
JOIN ledger l ON l.symbol = r.symbol AND l.z = r.z AND l.lim = r.lim AND l.i = r.last_i
