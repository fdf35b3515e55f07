-- Clean daily bars as a long panel, one series per symbol and field.
WITH clean AS (
    -- @clean_daily
),
long AS (
    UNPIVOT clean ON open, high, low, close, adj_close, volume INTO NAME field VALUE value
)
SELECT symbol || '_' || field AS series_id, trade_date AS ts, CAST(value AS DOUBLE) AS value
FROM long WHERE value IS NOT NULL
