-- Clean spot closes, with futures closes (smallest root) filling dates without a spot close.
WITH
-- @calendar
,
clean AS (
    -- @clean_daily
),
cands AS (
    SELECT symbol, trade_date AS ts, close AS value, 'spot' AS source, 1 AS priority, '' AS root
    FROM clean WHERE close IS NOT NULL
    UNION ALL
    SELECT f.underlying, f.trade_date, f.f_close, 'future', 2, f.root
    FROM futures_daily f JOIN eq_sessions s ON s.date = f.trade_date
    WHERE f.f_close IS NOT NULL AND (isfinite(f.f_close) OR isinf(f.f_close))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY priority, root) AS rk FROM cands
)
SELECT symbol, ts, value, source FROM ranked WHERE rk = 1
