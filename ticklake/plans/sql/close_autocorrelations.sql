-- Autocorrelations of each close series and its first difference at lags 0 to 20, with Bartlett bands.
WITH clean AS (
    -- @clean_daily
),
c AS (
    SELECT symbol, trade_date, close,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS diff
    FROM clean WHERE close IS NOT NULL
),
x AS (
    SELECT symbol, 'level' AS variant, trade_date, close AS v FROM c
    UNION ALL
    SELECT symbol, 'diff1', trade_date, diff FROM c WHERE diff IS NOT NULL
),
xi AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, variant ORDER BY trade_date) - 1 AS i,
           avg(v) OVER (PARTITION BY symbol, variant) AS m, count(*) OVER (PARTITION BY symbol, variant) AS n
    FROM x
),
lags AS (
    SELECT a.symbol, a.variant, k.lag, any_value(a.n) AS n, sum((a.v - a.m) * (b.v - b.m)) AS num
    FROM xi a, range(0, 21) k(lag), xi b
    WHERE b.symbol = a.symbol AND b.variant = a.variant AND b.i = a.i - k.lag AND k.lag < a.n
    GROUP BY a.symbol, a.variant, k.lag
),
den AS (
    SELECT symbol, variant, sum((v - m) * (v - m)) AS d FROM xi GROUP BY symbol, variant
),
ac AS (
    SELECT l.symbol, l.variant, l.lag, l.n, l.num / d.d AS acf FROM lags l JOIN den d USING (symbol, variant)
)
SELECT symbol, variant, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag = 0 THEN 0.0
            ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER (
                     PARTITION BY symbol, variant ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
                 / n) END AS band
FROM ac
