-- Yearly (252 sessions, two harmonics) and weekly (5 sessions) sine and cosine terms by row number,
-- for each close series and its next 20 sessions.
WITH clean AS (
    -- @clean_daily
),
future AS (
    -- @next_sessions
),
hist AS (
    SELECT symbol, trade_date AS ts, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS t
    FROM clean WHERE close IS NOT NULL
),
last AS (
    SELECT symbol, max(ts) AS last_date, count(*) AS n FROM hist GROUP BY symbol
),
fut AS (
    SELECT f.symbol, f.ts, CAST(l.n + f.step AS BIGINT) AS t
    FROM future f JOIN last l ON l.symbol = f.symbol
),
rows AS (
    SELECT symbol, ts, CAST(t AS BIGINT) AS t FROM hist UNION ALL SELECT symbol, ts, t FROM fut
)
SELECT symbol, ts, t,
       sin(2 * pi() * 1 * t / 252) AS sin_252_1, cos(2 * pi() * 1 * t / 252) AS cos_252_1,
       sin(2 * pi() * 2 * t / 252) AS sin_252_2, cos(2 * pi() * 2 * t / 252) AS cos_252_2,
       sin(2 * pi() * 1 * t / 5) AS sin_5_1, cos(2 * pi() * 1 * t / 5) AS cos_5_1
FROM rows
