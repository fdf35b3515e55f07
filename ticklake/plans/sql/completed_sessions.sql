-- For each landing instant, the latest equity session whose 17:00 New York close had passed.
WITH
-- @calendar
,
landed AS (
    SELECT DISTINCT landed_at, timezone('America/New_York', landed_at) AS local_ts FROM daily_quotes
),
picked AS (
    SELECT l.landed_at,
           CASE WHEN c.is_trading_day AND l.local_ts > CAST(CAST(l.local_ts AS DATE) AS TIMESTAMP) + INTERVAL 17 HOUR
                THEN c.day_no
                WHEN c.is_trading_day THEN c.day_no - 1
                ELSE c.day_no END AS want
    FROM landed l LEFT JOIN eq_cal c ON c.date = CAST(l.local_ts AS DATE)
)
SELECT p.landed_at, s.date AS session FROM picked p LEFT JOIN eq_sessions s ON s.day_no = p.want
