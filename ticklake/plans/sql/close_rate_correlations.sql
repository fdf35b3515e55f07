-- Pearson correlation of each symbol's close with each rate series over shared dates.
WITH clean AS (
    -- @clean_daily
),
rates AS (
    -- @rate_panel
),
j AS (
    SELECT c.symbol, r.series_code, c.close AS x, r.value AS y
    FROM clean c JOIN rates r ON r.obs_date = c.trade_date
    WHERE c.close IS NOT NULL AND r.value IS NOT NULL
)
SELECT symbol, series_code, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS corr
FROM j GROUP BY symbol, series_code
