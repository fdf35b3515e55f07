-- Clean daily bars and, told apart by table_name, landed rows dated on days without a session.
WITH
-- @calendar
,
clean AS (
    -- @clean_daily
),
landed AS (
    SELECT DISTINCT symbol, trade_date,
           CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
           CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
           CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
           CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END AS adj_close,
           volume, landed_at
    FROM daily_quotes
)
SELECT 'clean' AS table_name, symbol, trade_date, open, high, low, close, adj_close, volume, filled,
       CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS reason
FROM clean
UNION ALL
SELECT 'quarantine', symbol, trade_date, open, high, low, close, adj_close, CAST(volume AS DOUBLE), FALSE, landed_at,
       CASE WHEN trade_date BETWEEN DATE '1993-01-01' AND DATE '2021-12-31' THEN 'closed_day' ELSE 'outside_calendar' END
FROM landed WHERE trade_date NOT IN (SELECT date FROM eq_sessions)
