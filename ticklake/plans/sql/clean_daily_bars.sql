-- Clean daily bars: latest landing per key, sessions only, one row per
-- session between each symbol's first and last date, gaps filled linearly
-- by row position (trailing gaps keep the last value, leading gaps stay null).
WITH
-- @calendar
,
raw AS (
    -- NaN reads as null (tested as neither finite nor infinite).
    SELECT symbol, trade_date, landed_at,
           CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
           CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
           CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
           CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END AS adj_close,
           volume
    FROM daily_quotes
),
ranked AS (
    -- Latest landing wins; a tie between distinct rows goes to the greater
    -- values, a missing value counting as the smallest.
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY landed_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM raw
),
kept AS (
    SELECT r.symbol, r.trade_date, r.open, r.high, r.low, r.close, r.adj_close, CAST(r.volume AS DOUBLE) AS volume
    FROM ranked r JOIN eq_sessions s ON r.trade_date = s.date
    WHERE r.rn = 1
),
bounds AS (
    SELECT symbol, min(trade_date) AS first_d, max(trade_date) AS last_d FROM kept GROUP BY symbol
),
grid AS (
    SELECT b.symbol, s.date AS trade_date
    FROM bounds b JOIN eq_sessions s ON s.date BETWEEN b.first_d AND b.last_d
),
aligned AS (
    SELECT g.symbol, g.trade_date, k.open, k.high, k.low, k.close, k.adj_close, k.volume,
           k.symbol IS NULL AS filled,
           row_number() OVER (PARTITION BY g.symbol ORDER BY g.trade_date) AS pos
    FROM grid g LEFT JOIN kept k ON g.symbol = k.symbol AND g.trade_date = k.trade_date
),
neighbours AS (
    SELECT *,
        last_value(open IGNORE NULLS) OVER fw AS pv_open, last_value(CASE WHEN open IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_open,
        last_value(open IGNORE NULLS) OVER bw AS nv_open, last_value(CASE WHEN open IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_open,
        last_value(high IGNORE NULLS) OVER fw AS pv_high, last_value(CASE WHEN high IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_high,
        last_value(high IGNORE NULLS) OVER bw AS nv_high, last_value(CASE WHEN high IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_high,
        last_value(low IGNORE NULLS) OVER fw AS pv_low, last_value(CASE WHEN low IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_low,
        last_value(low IGNORE NULLS) OVER bw AS nv_low, last_value(CASE WHEN low IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_low,
        last_value(close IGNORE NULLS) OVER fw AS pv_close, last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_close,
        last_value(close IGNORE NULLS) OVER bw AS nv_close, last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_close,
        last_value(adj_close IGNORE NULLS) OVER fw AS pv_adj, last_value(CASE WHEN adj_close IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_adj,
        last_value(adj_close IGNORE NULLS) OVER bw AS nv_adj, last_value(CASE WHEN adj_close IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_adj,
        last_value(volume IGNORE NULLS) OVER fw AS pv_vol, last_value(CASE WHEN volume IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_vol,
        last_value(volume IGNORE NULLS) OVER bw AS nv_vol, last_value(CASE WHEN volume IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_vol
    FROM aligned
    WINDOW fw AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bw AS (PARTITION BY symbol ORDER BY trade_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date,
    CASE WHEN open IS NOT NULL THEN open WHEN pv_open IS NULL THEN NULL WHEN nv_open IS NULL THEN pv_open
         ELSE (nv_open - pv_open) / (np_open - pp_open) * (pos - pp_open) + pv_open END AS open,
    CASE WHEN high IS NOT NULL THEN high WHEN pv_high IS NULL THEN NULL WHEN nv_high IS NULL THEN pv_high
         ELSE (nv_high - pv_high) / (np_high - pp_high) * (pos - pp_high) + pv_high END AS high,
    CASE WHEN low IS NOT NULL THEN low WHEN pv_low IS NULL THEN NULL WHEN nv_low IS NULL THEN pv_low
         ELSE (nv_low - pv_low) / (np_low - pp_low) * (pos - pp_low) + pv_low END AS low,
    CASE WHEN close IS NOT NULL THEN close WHEN pv_close IS NULL THEN NULL WHEN nv_close IS NULL THEN pv_close
         ELSE (nv_close - pv_close) / (np_close - pp_close) * (pos - pp_close) + pv_close END AS close,
    CASE WHEN adj_close IS NOT NULL THEN adj_close WHEN pv_adj IS NULL THEN NULL WHEN nv_adj IS NULL THEN pv_adj
         ELSE (nv_adj - pv_adj) / (np_adj - pp_adj) * (pos - pp_adj) + pv_adj END AS adj_close,
    CASE WHEN volume IS NOT NULL THEN volume WHEN pv_vol IS NULL THEN NULL WHEN nv_vol IS NULL THEN pv_vol
         ELSE (nv_vol - pv_vol) / (np_vol - pp_vol) * (pos - pp_vol) + pv_vol END AS volume,
    filled
FROM neighbours
