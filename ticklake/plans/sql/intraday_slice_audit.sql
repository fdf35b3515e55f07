-- Completeness and cleanliness of each series' monthly intraday slices: rows, repeats, restated keys,
-- invalid rows, expected grid bars between the series' first and last valid bar, and missing bars.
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
v AS (
    SELECT q.*, second(q.bar_time) = 0 AND date_trunc('second', q.bar_time) = q.bar_time
                AND q.mod >= 300 AND q.mod < 1260 AND (q.mod - 300) % q.interval_min = 0
                AND s.date IS NOT NULL AND NOT coalesce(q.high < q.low, false) AS valid
    FROM q LEFT JOIN eq_sessions s ON s.date = CAST(q.bar_time AS DATE)
),
distinct_rows AS (
    SELECT symbol, venue, interval_min, bar_time, slice_name, landed_at, open, high, low, close, volume, valid,
           count(*) AS c
    FROM v GROUP BY ALL
),
per_key AS (
    SELECT symbol, venue, interval_min, slice_name, bar_time, sum(c) AS n_rows, count(*) AS n_distinct,
           sum(CASE WHEN valid THEN 0 ELSE c END) AS n_invalid, bool_or(valid) AS any_valid
    FROM distinct_rows GROUP BY ALL
),
stats AS (
    SELECT symbol, venue, interval_min, slice_name, CAST(sum(n_rows) AS BIGINT) AS rows,
           CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS repeats,
           CAST(count(*) FILTER (WHERE n_distinct >= 2) AS BIGINT) AS restated,
           CAST(sum(n_invalid) AS BIGINT) AS invalid,
           count(*) FILTER (WHERE any_valid) AS valid_times
    FROM per_key GROUP BY ALL
),
bounds AS (
    SELECT symbol, venue, interval_min, min(bar_time) AS first_t, max(bar_time) AS last_t
    FROM per_key WHERE any_valid GROUP BY ALL
),
closes AS (
    SELECT s.date, coalesce(min(e.close_time), 1260) AS close_min
    FROM eq_sessions s LEFT JOIN exchange_closures e
      ON e.closure_date = s.date AND e.market = 'EQ' AND e.kind = 'early_close'
    GROUP BY s.date
),
per_day AS (
    SELECT b.symbol, b.venue, b.interval_min, c.date,
           greatest(0, least(960 // b.interval_min,
                             CAST(ceil((least(c.close_min, 1260) - 300) / b.interval_min) AS BIGINT))) AS n_slots,
           b.first_t, b.last_t
    FROM bounds b JOIN closes c ON c.date BETWEEN CAST(b.first_t AS DATE) AND CAST(b.last_t AS DATE)
),
expected AS (
    SELECT symbol, venue, interval_min,
           'y' || (year(date) - 2019) || 'm' || lpad(CAST(month(date) AS VARCHAR), 2, '0') AS slice_name,
           sum(greatest(0,
               CASE WHEN date = CAST(last_t AS DATE)
                    THEN least(n_slots, CAST(floor((hour(last_t) * 60 + minute(last_t) - 300) / interval_min) AS BIGINT) + 1)
                    ELSE n_slots END
             - CASE WHEN date = CAST(first_t AS DATE)
                    THEN CAST(ceil((hour(first_t) * 60 + minute(first_t) - 300) / interval_min) AS BIGINT)
                    ELSE 0 END)) AS expected
    FROM per_day GROUP BY ALL
)
SELECT s.symbol, s.venue, s.interval_min, s.slice_name, s.rows, s.repeats, s.restated, s.invalid,
       CAST(coalesce(e.expected, 0) AS BIGINT) AS expected,
       CAST(coalesce(e.expected, 0) - s.valid_times AS BIGINT) AS missing,
       s.rows > 0 AND s.invalid = 0 AND coalesce(e.expected, 0) - s.valid_times = 0 AS ok
FROM stats s LEFT JOIN expected e
  ON e.symbol = s.symbol AND e.venue = s.venue AND e.interval_min = s.interval_min AND e.slice_name = s.slice_name
