-- Bars per series and date against the session grid's bar count for that interval.
WITH
-- @calendar
,
bars AS (
    -- @consolidated
),
per_day AS (
    SELECT symbol, venue, interval_min, CAST(bar_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS bars
    FROM bars GROUP BY ALL
),
closes AS (
    SELECT s.date, coalesce(min(e.close_time), 1260) AS close_min
    FROM eq_sessions s LEFT JOIN exchange_closures e
      ON e.closure_date = s.date AND e.market = 'EQ' AND e.kind = 'early_close'
    GROUP BY s.date
)
SELECT p.symbol, p.venue, p.interval_min, p.date, p.bars,
       CAST(CASE WHEN c.close_min IS NULL THEN 0
                 ELSE greatest(0, least(960 // p.interval_min,
                                        CAST(ceil((least(c.close_min, 1260) - 300) / p.interval_min) AS BIGINT)))
            END AS BIGINT) AS expected,
       p.bars < CASE WHEN c.close_min IS NULL THEN 0
                     ELSE greatest(0, least(960 // p.interval_min,
                                            CAST(ceil((least(c.close_min, 1260) - 300) / p.interval_min) AS BIGINT)))
                END AS short
FROM per_day p LEFT JOIN closes c ON c.date = p.date
