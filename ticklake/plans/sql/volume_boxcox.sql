-- Box-Cox transform of each positive volume series with lambda chosen by maximum likelihood on a grid.
WITH clean AS (
    -- @clean_daily
),
v AS (
    SELECT symbol, trade_date, volume AS y FROM clean WHERE volume > 0
),
grid AS (
    SELECT i, i / 100.0 AS lam FROM range(-200, 201) t(i)
),
ll AS (
    SELECT v.symbol, g.i, g.lam,
           -count(*) / 2.0 * ln(var_pop(CASE WHEN g.i = 0 THEN ln(v.y) ELSE (pow(v.y, g.lam) - 1) / g.lam END))
           + (g.lam - 1) * sum(ln(v.y)) AS ll
    FROM v, grid g GROUP BY v.symbol, g.i, g.lam
),
best AS (
    SELECT symbol, arg_max(lam, (ll, -i)) AS lam, arg_max(i, (ll, -i)) AS i FROM ll GROUP BY symbol
)
SELECT v.symbol, v.trade_date, b.lam AS lambda, v.y AS value,
       CASE WHEN b.i = 0 THEN ln(v.y) ELSE (pow(v.y, b.lam) - 1) / b.lam END AS transformed
FROM v JOIN best b ON b.symbol = v.symbol
