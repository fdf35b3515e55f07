-- The next 20 equity sessions after each clean daily series ends, continuing its row index.
WITH
-- @calendar_to_2031
,
clean AS (
    -- @clean_daily
),
last AS (
    SELECT c.symbol, max(c.trade_date) AS last_date, count(*) AS n FROM clean c GROUP BY c.symbol
),
numbered AS (
    SELECT l.*, k.day_no AS last_no FROM last l JOIN eq_cal k ON k.date = l.last_date
)
SELECT n.symbol, CAST(st.step AS INTEGER) AS step, s.date AS ts, CAST(n.n - 1 + st.step AS BIGINT) AS row_index
FROM numbered n CROSS JOIN range(1, 21) st(step)
LEFT JOIN eq_sessions s ON s.day_no = n.last_no + st.step
