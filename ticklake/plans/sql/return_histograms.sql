-- Twenty equal-width bins of close-to-close returns per symbol, empty bins included.
WITH clean AS (
    -- @clean_daily
),
r AS (
    SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r
    FROM clean WHERE close IS NOT NULL
),
rr AS (
    SELECT * FROM r WHERE r IS NOT NULL
),
rng AS (
    SELECT symbol, min(r) AS mn, max(r) AS mx, (max(r) - min(r)) / 20.0 AS width FROM rr GROUP BY symbol
),
grid AS (
    SELECT g.symbol, g.mn, g.mx, g.width, b.bin
    FROM rng g, range(1, 21) b(bin) WHERE g.mx > g.mn OR b.bin = 1
),
edges AS (
    SELECT *, CASE WHEN mx > mn THEN mn + (bin - 1) * width ELSE mn END AS lo,
              CASE WHEN mx <= mn THEN mx WHEN bin = 20 THEN mx ELSE mn + bin * width END AS hi
    FROM grid
),
placed AS (
    SELECT rr.symbol, max(e.bin) AS bin FROM rr JOIN edges e ON e.symbol = rr.symbol AND e.lo <= rr.r
    GROUP BY rr.symbol, rr.trade_date
),
counts AS (
    SELECT symbol, bin, count(*) AS n FROM placed GROUP BY symbol, bin
)
SELECT e.symbol, CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM edges e LEFT JOIN counts c ON c.symbol = e.symbol AND c.bin = e.bin
