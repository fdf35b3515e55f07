-- Each symbol's close beside a region's overnight, target and five-year Treasury rates on shared dates.
WITH clean AS (
    -- @clean_daily
),
rates AS (
    -- @rate_panel
),
r AS (
    SELECT split_part(series_code, '_', 1) AS kind, substr(series_code, strpos(series_code, '_') + 1) AS region,
           obs_date AS ts, value
    FROM rates WHERE value IS NOT NULL AND split_part(series_code, '_', 1) IN ('OVN', 'TGTU', 'TSY05Y')
),
wide AS (
    SELECT region, ts, max(value) FILTER (WHERE kind = 'OVN') AS ovn, max(value) FILTER (WHERE kind = 'TGTU') AS tgtu,
           max(value) FILTER (WHERE kind = 'TSY05Y') AS tsy05y
    FROM r GROUP BY region, ts
)
SELECT c.symbol, w.region, w.ts, c.close, w.ovn, w.tgtu, w.tsy05y
FROM clean c JOIN wide w ON w.ts = c.trade_date
WHERE c.close IS NOT NULL AND w.ovn IS NOT NULL AND w.tgtu IS NOT NULL AND w.tsy05y IS NOT NULL
