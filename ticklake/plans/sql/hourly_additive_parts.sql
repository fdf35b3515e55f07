-- Additive decomposition of hourly closes per symbol and venue with a 16-bar period.
WITH bars AS (
    -- @consolidated
),
x AS (
    SELECT symbol, venue, bar_time, close AS v,
           row_number() OVER (PARTITION BY symbol, venue ORDER BY bar_time) - 1 AS i,
           count(*) OVER (PARTITION BY symbol, venue) AS n
    FROM bars WHERE interval_min = 60 AND close IS NOT NULL
),
t AS (
    SELECT *, CASE WHEN i >= 8 AND i + 8 <= n - 1 THEN
                  (0.5 * lag(v, 8) OVER w + sum(v) OVER (w ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
                   + 0.5 * lead(v, 8) OVER w) / 16 END AS trend
    FROM x WINDOW w AS (PARTITION BY symbol, venue ORDER BY i)
),
phase AS (
    SELECT symbol, venue, i % 16 AS ph, avg(v - trend) AS pm FROM t WHERE trend IS NOT NULL GROUP BY ALL
),
centre AS (
    SELECT symbol, venue, avg(pm) AS c FROM phase GROUP BY ALL
)
SELECT t.symbol, t.venue, t.bar_time, t.v AS observed, t.trend, p.pm - c.c AS seasonal,
       t.v - t.trend - (p.pm - c.c) AS resid
FROM t LEFT JOIN phase p ON p.symbol = t.symbol AND p.venue = t.venue AND p.ph = t.i % 16
LEFT JOIN centre c ON c.symbol = t.symbol AND c.venue = t.venue
