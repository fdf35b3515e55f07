-- Per rate series and equity session, the newest observation published before that day.
WITH
-- @calendar
,
obs AS (
    SELECT DISTINCT series_code, obs_date, published_at,
           CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value
    FROM rate_observations
),
known AS (
    SELECT o.*, s.date AS trade_date,
           row_number() OVER (PARTITION BY o.series_code, o.obs_date, s.date
                              ORDER BY o.published_at DESC, o.value DESC NULLS LAST) AS version
    FROM obs o JOIN eq_sessions s ON o.published_at < CAST(s.date AS TIMESTAMP) AT TIME ZONE 'UTC'
),
newest AS (
    SELECT *, row_number() OVER (PARTITION BY series_code, trade_date ORDER BY obs_date DESC) AS rk
    FROM known WHERE version = 1 AND value IS NOT NULL
)
SELECT series_code, trade_date, obs_date, value, published_at,
       CAST(date_diff('day', obs_date, trade_date) AS INTEGER) AS age_days
FROM newest WHERE rk = 1
