-- History slice bounds for every 2021 session and lookbacks of 1, 3, 5 and 10 years and all history.
WITH
-- @calendar
,
grid AS (
    SELECT s.date AS as_of, y.years,
           CASE WHEN y.years = 0 THEN DATE '1993-01-29'
                ELSE greatest(make_date(year(s.date) - y.years, 5, 1), DATE '1993-01-29') END AS cand
    FROM eq_sessions s, (VALUES (1), (3), (5), (10), (0)) y(years)
    WHERE year(s.date) = 2021
),
rolled AS (
    SELECT g.*, CASE WHEN c.is_trading_day THEN c.day_no ELSE c.day_no + 1 END AS want
    FROM grid g JOIN eq_cal c ON c.date = g.cand
)
SELECT r.as_of, CAST(r.years AS INTEGER) AS years,
       CASE WHEN r.years = 0 THEN 'All' ELSE CAST(r.years AS VARCHAR) || 'Y' END AS label,
       s.date AS start, r.as_of AS "end"
FROM rolled r LEFT JOIN eq_sessions s ON s.day_no = r.want
