-- Monday, Wednesday and Friday expiries on 2018-2021 sessions; closed Mondays move to the next
-- session, closed Wednesdays and Fridays to the previous one.
WITH
-- @calendar
,
expiry AS (
    SELECT DISTINCT CASE WHEN is_trading_day THEN day_no WHEN isodow(date) = 1 THEN day_no + 1 ELSE day_no END
           AS day_no
    FROM eq_cal WHERE isodow(date) IN (1, 3, 5)
)
SELECT s.date, CAST(CASE WHEN e.day_no IS NULL THEN 0 ELSE 1 END AS INTEGER) AS flag
FROM eq_sessions s LEFT JOIN expiry e ON e.day_no = s.day_no
WHERE s.date BETWEEN DATE '2018-01-01' AND DATE '2021-12-31'
