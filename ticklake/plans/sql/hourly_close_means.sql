-- Hourly means of sub-hourly closes per series over every clock hour between its first and last bar.
WITH bars AS (
    -- @consolidated
),
sub AS (
    SELECT * FROM bars WHERE interval_min < 60
),
bounds AS (
    SELECT symbol, venue, interval_min, date_trunc('hour', min(bar_time)) AS a, date_trunc('hour', max(bar_time)) AS b
    FROM sub GROUP BY ALL
),
hours AS (
    SELECT symbol, venue, interval_min, CAST(h AS TIMESTAMP) AS hour
    FROM bounds, range(a, b + INTERVAL 1 HOUR, INTERVAL 1 HOUR) t(h)
),
means AS (
    SELECT symbol, venue, interval_min, date_trunc('hour', bar_time) AS hour, avg(close) AS mean_close,
           CAST(count(close) AS BIGINT) AS n
    FROM sub GROUP BY ALL
)
SELECT h.symbol, h.venue, h.interval_min, h.hour, m.mean_close, CAST(coalesce(m.n, 0) AS BIGINT) AS n
FROM hours h LEFT JOIN means m USING (symbol, venue, interval_min, hour)
