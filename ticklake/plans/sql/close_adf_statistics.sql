-- Dickey-Fuller t-ratios with a constant and one lagged difference, at 0, 1 and 2 differences.
WITH clean AS (
    -- @clean_daily
),
c0 AS (
    SELECT symbol, trade_date, close AS y FROM clean WHERE close IS NOT NULL
),
c1 AS (
    SELECT symbol, trade_date, y - lag(y) OVER (PARTITION BY symbol ORDER BY trade_date) AS y FROM c0
),
c2 AS (
    SELECT symbol, trade_date, y - lag(y) OVER (PARTITION BY symbol ORDER BY trade_date) AS y FROM c1
),
series AS (
    SELECT 0 AS diffs, * FROM c0
    UNION ALL SELECT 1, * FROM c1 WHERE y IS NOT NULL
    UNION ALL SELECT 2, * FROM c2 WHERE y IS NOT NULL
),
rows AS (
    SELECT symbol, diffs, y - lag(y) OVER w AS z, lag(y) OVER w AS a, lag(y) OVER w - lag(y, 2) OVER w AS b
    FROM series WINDOW w AS (PARTITION BY symbol, diffs ORDER BY trade_date)
),
m AS (
    SELECT symbol, diffs, count(*) AS nobs, var_pop(a) AS saa, var_pop(b) AS sbb, covar_pop(a, b) AS sab,
           covar_pop(a, z) AS saz, covar_pop(b, z) AS sbz, var_pop(z) AS szz
    FROM rows WHERE z IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL GROUP BY symbol, diffs
),
s AS (
    SELECT *, saa * sbb - sab * sab AS det FROM m
),
beta AS (
    SELECT *, (sbb * saz - sab * sbz) / nullif(det, 0) AS ba, (saa * sbz - sab * saz) / nullif(det, 0) AS bb FROM s
),
v AS (
    SELECT *, ((szz - ba * saz - bb * sbz) * nobs) / nullif(nobs - 3, 0) * sbb / nullif(det * nobs, 0) AS var_a
    FROM beta
)
SELECT symbol, CAST(diffs AS INTEGER) AS diffs,
       CASE WHEN nobs >= 4 AND det > 0 AND var_a > 0 THEN ba / sqrt(var_a) END AS stat,
       CAST(1 AS INTEGER) AS lags, CAST(nobs AS BIGINT) AS nobs
FROM v
