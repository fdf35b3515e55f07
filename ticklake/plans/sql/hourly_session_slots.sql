-- Hourly bar slots of every equity session from 2020-01-02 to 2021-12-31, cut at early closes.
WITH
-- @calendar
,
closes AS (
    SELECT s.date, coalesce(min(e.close_time), 1260) AS close_min
    FROM eq_sessions s LEFT JOIN exchange_closures e
      ON e.closure_date = s.date AND e.market = 'EQ' AND e.kind = 'early_close'
    WHERE s.date BETWEEN DATE '2020-01-02' AND DATE '2021-12-31'
    GROUP BY s.date
),
slots AS (
    SELECT date, greatest(0, least(16, CAST(ceil((least(close_min, 1260) - 300) / 60) AS INTEGER))) AS n FROM closes
)
SELECT CAST(date AS TIMESTAMP) + to_minutes(CAST(300 + 60 * k AS BIGINT)) AS bar_time, date AS session,
       CAST(k AS INTEGER) AS slot_no
FROM slots, range(0, n) t(k)
