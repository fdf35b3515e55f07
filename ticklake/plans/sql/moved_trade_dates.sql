-- Each distinct trade date moved -5, -1, 0, 1 and 5 sessions, closed dates rolled forward first.
WITH
-- @calendar
,
moves AS (
    SELECT DISTINCT d.trade_date, m.n
    FROM daily_quotes d, (VALUES (-5), (-1), (0), (1), (5)) m(n)
),
rolled AS (
    SELECT m.trade_date, m.n,
           CASE WHEN c.is_trading_day THEN c.day_no ELSE c.day_no + 1 END + m.n AS want
    FROM moves m LEFT JOIN eq_cal c ON c.date = m.trade_date
)
SELECT r.trade_date, CAST(r.n AS INTEGER) AS n, s.date AS target
FROM rolled r LEFT JOIN eq_sessions s ON s.day_no = r.want
