-- Futures bars on equity sessions, aligned per root and filled by row position,
-- each paired with the underlying's clean bar on the next session.
WITH
-- @calendar
,
clean AS (
    -- @clean_daily
),
fut AS (
    SELECT f.root, f.underlying, f.trade_date,
           CASE WHEN isfinite(f_open) OR isinf(f_open) THEN f_open END AS f_open,
           CASE WHEN isfinite(f_high) OR isinf(f_high) THEN f_high END AS f_high,
           CASE WHEN isfinite(f_low) OR isinf(f_low) THEN f_low END AS f_low,
           CASE WHEN isfinite(f_close) OR isinf(f_close) THEN f_close END AS f_close,
           CAST(f_volume AS DOUBLE) AS f_volume
    FROM futures_daily f JOIN eq_sessions s ON s.date = f.trade_date
),
bounds AS (
    SELECT root, min(underlying) AS underlying, min(trade_date) AS a, max(trade_date) AS b FROM fut GROUP BY root
),
aligned AS (
    SELECT b.root, b.underlying, s.date AS trade_date, s.day_no, f.f_open, f.f_high, f.f_low, f.f_close, f.f_volume,
           row_number() OVER (PARTITION BY b.root ORDER BY s.date) AS pos
    FROM bounds b JOIN eq_sessions s ON s.date BETWEEN b.a AND b.b
    LEFT JOIN fut f ON f.root = b.root AND f.trade_date = s.date
),
neighbours AS (
    SELECT *,
        last_value(f_open IGNORE NULLS) OVER fw AS pv_f_open, last_value(CASE WHEN f_open IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_f_open,
        last_value(f_open IGNORE NULLS) OVER bw AS nv_f_open, last_value(CASE WHEN f_open IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_f_open,
        last_value(f_high IGNORE NULLS) OVER fw AS pv_f_high, last_value(CASE WHEN f_high IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_f_high,
        last_value(f_high IGNORE NULLS) OVER bw AS nv_f_high, last_value(CASE WHEN f_high IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_f_high,
        last_value(f_low IGNORE NULLS) OVER fw AS pv_f_low, last_value(CASE WHEN f_low IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_f_low,
        last_value(f_low IGNORE NULLS) OVER bw AS nv_f_low, last_value(CASE WHEN f_low IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_f_low,
        last_value(f_close IGNORE NULLS) OVER fw AS pv_f_close, last_value(CASE WHEN f_close IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_f_close,
        last_value(f_close IGNORE NULLS) OVER bw AS nv_f_close, last_value(CASE WHEN f_close IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_f_close,
        last_value(f_volume IGNORE NULLS) OVER fw AS pv_f_volume, last_value(CASE WHEN f_volume IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_f_volume,
        last_value(f_volume IGNORE NULLS) OVER bw AS nv_f_volume, last_value(CASE WHEN f_volume IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_f_volume
    FROM aligned
    WINDOW fw AS (PARTITION BY root ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bw AS (PARTITION BY root ORDER BY trade_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
filled AS (
    SELECT root, underlying, trade_date, day_no,
    CASE WHEN f_open IS NOT NULL THEN f_open WHEN pv_f_open IS NULL THEN NULL WHEN nv_f_open IS NULL THEN pv_f_open
         ELSE (nv_f_open - pv_f_open) / (np_f_open - pp_f_open) * (pos - pp_f_open) + pv_f_open END AS f_open,
    CASE WHEN f_high IS NOT NULL THEN f_high WHEN pv_f_high IS NULL THEN NULL WHEN nv_f_high IS NULL THEN pv_f_high
         ELSE (nv_f_high - pv_f_high) / (np_f_high - pp_f_high) * (pos - pp_f_high) + pv_f_high END AS f_high,
    CASE WHEN f_low IS NOT NULL THEN f_low WHEN pv_f_low IS NULL THEN NULL WHEN nv_f_low IS NULL THEN pv_f_low
         ELSE (nv_f_low - pv_f_low) / (np_f_low - pp_f_low) * (pos - pp_f_low) + pv_f_low END AS f_low,
    CASE WHEN f_close IS NOT NULL THEN f_close WHEN pv_f_close IS NULL THEN NULL WHEN nv_f_close IS NULL THEN pv_f_close
         ELSE (nv_f_close - pv_f_close) / (np_f_close - pp_f_close) * (pos - pp_f_close) + pv_f_close END AS f_close,
    CASE WHEN f_volume IS NOT NULL THEN f_volume WHEN pv_f_volume IS NULL THEN NULL WHEN nv_f_volume IS NULL THEN pv_f_volume
         ELSE (nv_f_volume - pv_f_volume) / (np_f_volume - pp_f_volume) * (pos - pp_f_volume) + pv_f_volume END AS f_volume
    FROM neighbours
)
SELECT f.root, f.underlying, f.trade_date, f.f_open, f.f_high, f.f_low, f.f_close, f.f_volume,
       c.trade_date AS next_date, c.close
FROM filled f
LEFT JOIN eq_sessions n ON n.day_no = f.day_no + 1
LEFT JOIN clean c ON c.symbol = f.underlying AND c.trade_date = n.date
