-- Valid intraday bars, one per series and bar time: latest landing wins,
-- with the number of distinct landed rows of the key.
WITH
-- @calendar
,
q AS (
    SELECT symbol, venue, interval_min, bar_time, slice_name, landed_at, volume,
           CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
           CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
           CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
           CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
           hour(bar_time) * 60 + minute(bar_time) AS mod
    FROM intraday_quotes
),
valid AS (
    SELECT q.* FROM q JOIN eq_sessions s ON CAST(q.bar_time AS DATE) = s.date
    WHERE second(q.bar_time) = 0 AND date_trunc('second', q.bar_time) = q.bar_time
      AND q.mod >= 300 AND q.mod < 1260 AND (q.mod - 300) % q.interval_min = 0
      AND NOT coalesce(q.high < q.low, false)
),
distinct_rows AS (
    SELECT DISTINCT symbol, venue, interval_min, bar_time, landed_at, open, high, low, close, volume, slice_name
    FROM valid
),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY symbol, venue, interval_min, bar_time
               ORDER BY landed_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                        close DESC NULLS LAST, volume DESC NULLS LAST, slice_name DESC NULLS LAST) AS rn,
           CAST(count(*) OVER (PARTITION BY symbol, venue, interval_min, bar_time) AS INTEGER) AS n_versions
    FROM distinct_rows
)
SELECT symbol, venue, interval_min, bar_time, open, high, low, close, volume, slice_name, n_versions
FROM ranked WHERE rn = 1
