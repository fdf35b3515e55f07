-- Landed daily rows with a missing (null or NaN) value, naming the missing columns in order.
WITH m AS (
    SELECT symbol, trade_date, landed_at,
           list_filter([
               CASE WHEN open IS NULL OR NOT (isfinite(open) OR isinf(open)) THEN 'open' END,
               CASE WHEN high IS NULL OR NOT (isfinite(high) OR isinf(high)) THEN 'high' END,
               CASE WHEN low IS NULL OR NOT (isfinite(low) OR isinf(low)) THEN 'low' END,
               CASE WHEN close IS NULL OR NOT (isfinite(close) OR isinf(close)) THEN 'close' END,
               CASE WHEN adj_close IS NULL OR NOT (isfinite(adj_close) OR isinf(adj_close)) THEN 'adj_close' END,
               CASE WHEN volume IS NULL THEN 'volume' END], lambda x: x IS NOT NULL) AS missing
    FROM daily_quotes
)
SELECT symbol, trade_date, landed_at, missing FROM m WHERE len(missing) > 0
