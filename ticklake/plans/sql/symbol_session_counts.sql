-- Sessions in each symbol's history and in the three months before its last date.
WITH
-- @calendar
,
bounds AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM daily_quotes GROUP BY symbol
)
SELECT b.symbol, b.first_date, b.last_date,
       CAST(count(*) FILTER (WHERE s.date BETWEEN b.first_date AND b.last_date) AS INTEGER) AS sessions,
       CAST(count(*) FILTER (WHERE s.date > CAST(b.last_date - INTERVAL 3 MONTH AS DATE) AND s.date <= b.last_date)
            AS INTEGER) AS last_3m
FROM bounds b LEFT JOIN eq_sessions s ON s.date BETWEEN CAST(b.last_date - INTERVAL 3 MONTH AS DATE) AND b.last_date
                                      OR s.date BETWEEN b.first_date AND b.last_date
GROUP BY b.symbol, b.first_date, b.last_date
