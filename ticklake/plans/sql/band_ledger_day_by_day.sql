-- The band rule replayed day by day (a recursive walk over each symbol's
-- predicted rows) for every z in {0.5, 1, 1.5, 2} and lim in {-0.5, 0, 0.5, 1}:
-- one ledger row per symbol, setting and predicted row.
WITH RECURSIVE clean AS (
    -- @clean_daily
),
d AS (
    SELECT symbol, trade_date, high, low, close,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS diff,
           lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
    FROM clean WHERE close IS NOT NULL
),
p AS (
    SELECT *, count(diff) OVER b AS n_before, avg(diff) OVER b AS mean_d, stddev_samp(diff) OVER b AS sd
    FROM d
    WINDOW b AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pred AS (
    SELECT symbol, trade_date, high, low, close, prev + mean_d AS yhat, sd AS se,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i
    FROM p WHERE n_before >= 2
),
grid AS (
    SELECT CAST(z AS DOUBLE) AS z, CAST(lim AS DOUBLE) AS lim
    FROM (VALUES (0.5), (1.0), (1.5), (2.0)) zz(z), (VALUES (-0.5), (0.0), (0.5), (1.0)) ll(lim)
),
bars AS (
    SELECT p.*, g.z, g.lim, p.yhat + g.z * p.se AS upper, p.yhat - g.z * p.se AS lower
    FROM pred p, grid g
),
ledger AS (
    SELECT symbol, z, lim, i, true AS invested, CAST(100 AS DOUBLE) AS units, 100 * close AS value, false AS filled, false AS triggered,
           100 * close AS cost
    FROM bars WHERE i = 1
    UNION ALL
    SELECT symbol, z, lim, i,
           CASE WHEN fill_sell THEN false WHEN fill_buy THEN true ELSE invested END,
           CASE WHEN fill_sell THEN units * sell_px WHEN fill_buy THEN units / buy_px ELSE units END,
           CASE WHEN fill_sell THEN units * sell_px
                WHEN fill_buy THEN units / buy_px * low
                WHEN NOT invested THEN units
                WHEN trig THEN units * low
                ELSE value END,
           fill_sell OR fill_buy, trig, cost
    FROM (
        SELECT b.symbol, b.z, b.lim, b.i, b.low, l.invested, l.units, l.value, l.cost,
               b.upper * (1.0 + b.lim / 100.0) AS sell_px, b.lower * (1.0 - b.lim / 100.0) AS buy_px,
               CASE WHEN l.invested THEN b.high > b.upper ELSE b.low < b.lower END AS trig,
               l.invested AND b.high > b.upper AND b.high > b.upper * (1.0 + b.lim / 100.0) AS fill_sell,
               NOT l.invested AND b.low < b.lower AND b.low < b.lower * (1.0 - b.lim / 100.0) AS fill_buy
        FROM ledger l JOIN bars b ON b.symbol = l.symbol AND b.z = l.z AND b.lim = l.lim AND b.i = l.i + 1
    )
)
SELECT l.symbol, l.z, l.lim, l.i, b.trade_date, b.close, b.lower, b.upper, l.invested,
       CASE WHEN l.invested THEN l.units ELSE 0.0 END AS shares,
       CASE WHEN l.invested THEN 0.0 ELSE l.units END AS cash,
       l.triggered, l.filled, l.value, l.cost
FROM ledger l JOIN bars b ON b.symbol = l.symbol AND b.z = l.z AND b.lim = l.lim AND b.i = l.i
