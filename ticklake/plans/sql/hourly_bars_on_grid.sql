-- Hourly bars of each symbol and venue relabelled by position onto the session slots between its first
-- and last bar; a series whose bar count differs from the slot count gets one row with ok false.
WITH
-- @calendar
,
bars AS (
    -- @consolidated
),
h AS (
    SELECT symbol, venue, bar_time, close,
           row_number() OVER (PARTITION BY symbol, venue ORDER BY bar_time) - 1 AS row_index
    FROM bars WHERE interval_min = 60
),
bounds AS (
    SELECT symbol, venue, min(bar_time) AS first_t, max(bar_time) AS last_t, count(*) AS n FROM h GROUP BY ALL
),
closes AS (
    SELECT s.date, coalesce(min(e.close_time), 1260) AS close_min
    FROM eq_sessions s LEFT JOIN exchange_closures e
      ON e.closure_date = s.date AND e.market = 'EQ' AND e.kind = 'early_close'
    GROUP BY s.date
),
slots AS (
    SELECT b.symbol, b.venue, CAST(c.date AS TIMESTAMP) + to_minutes(CAST(300 + 60 * k AS BIGINT)) AS ts
    FROM bounds b
    JOIN closes c ON c.date BETWEEN CAST(b.first_t AS DATE) AND CAST(b.last_t AS DATE),
    range(0, 16) t(k)
    WHERE k < greatest(0, least(16, CAST(ceil((least(c.close_min, 1260) - 300) / 60) AS INTEGER)))
),
kept AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.symbol, s.venue ORDER BY s.ts) - 1 AS row_index
    FROM slots s JOIN bounds b ON b.symbol = s.symbol AND b.venue = s.venue
    WHERE s.ts BETWEEN b.first_t AND b.last_t
),
counts AS (
    SELECT b.symbol, b.venue, b.n, count(k.ts) AS n_slots
    FROM bounds b LEFT JOIN kept k ON k.symbol = b.symbol AND k.venue = b.venue GROUP BY ALL
)
SELECT h.symbol, h.venue, CAST(h.row_index AS BIGINT) AS row_index, k.ts, h.close, true AS ok
FROM h JOIN counts c ON c.symbol = h.symbol AND c.venue = h.venue AND c.n = c.n_slots
JOIN kept k ON k.symbol = h.symbol AND k.venue = h.venue AND k.row_index = h.row_index
UNION ALL
SELECT symbol, venue, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP), CAST(NULL AS DOUBLE), false
FROM counts WHERE n <> n_slots
