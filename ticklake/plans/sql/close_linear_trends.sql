-- Least-squares line of each clean close on its zero-based row number.
WITH clean AS (
    -- @clean_daily
),
x AS (
    SELECT symbol, close AS y, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS DOUBLE) AS x
    FROM clean WHERE close IS NOT NULL
),
g AS (
    SELECT symbol, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy, avg(x) AS mx,
           avg(y) AS my
    FROM x GROUP BY symbol
)
SELECT symbol, CAST(n AS BIGINT) AS n, cxy / vx AS slope, my - cxy / vx * mx AS intercept,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g WHERE n >= 2
