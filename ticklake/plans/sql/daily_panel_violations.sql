-- Key, repeat, calendar, range and missing-close violations of the landed daily bars per symbol.
WITH
-- @calendar
,
rows AS (
    SELECT symbol, trade_date, open, high, low, close, adj_close, volume, landed_at, count(*) AS c
    FROM daily_quotes GROUP BY ALL
),
flagged AS (
    SELECT r.*, s.date IS NULL AS off,
           coalesce(nh < nl, false) OR coalesce(nc < nl OR nc > nh, false) AS bad,
           r.close IS NULL OR NOT (isfinite(r.close) OR isinf(r.close)) AS nullc
    FROM (SELECT *, CASE WHEN isfinite(high) OR isinf(high) THEN high END AS nh,
                    CASE WHEN isfinite(low) OR isinf(low) THEN low END AS nl,
                    CASE WHEN isfinite(close) OR isinf(close) THEN close END AS nc FROM rows) r
    LEFT JOIN eq_sessions s ON s.date = r.trade_date
),
per_key AS (
    SELECT symbol, trade_date, count(*) AS n_distinct, sum(c) AS n_rows,
           sum(CASE WHEN off THEN c ELSE 0 END) AS off, sum(CASE WHEN bad THEN c ELSE 0 END) AS bad,
           sum(CASE WHEN nullc THEN c ELSE 0 END) AS nullc
    FROM flagged GROUP BY symbol, trade_date
),
out AS (
    SELECT symbol, CAST(count(*) FILTER (WHERE n_distinct > 1) AS BIGINT) AS dup_keys,
           CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS repeats, CAST(sum(off) AS BIGINT) AS off_calendar,
           CAST(sum(bad) AS BIGINT) AS bad_range, CAST(sum(nullc) AS BIGINT) AS null_close
    FROM per_key GROUP BY symbol
)
SELECT *, dup_keys = 0 AND repeats = 0 AND off_calendar = 0 AND bad_range = 0 AND null_close = 0 AS ok FROM out
