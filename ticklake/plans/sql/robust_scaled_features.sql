-- Futures features scaled by the training median and interquartile range of each underlying.
WITH rows AS (
    -- @futures_next
),
split AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5('729|' || underlying || '|' || strftime(trade_date, '%Y-%m-%d')), 1, 8))
                            AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS part
    FROM rows WHERE close IS NOT NULL
),
long AS (
    UNPIVOT split ON f_open, f_high, f_low, f_close, f_volume INTO NAME feature VALUE x
),
q AS (
    SELECT underlying, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
           quantile_cont(x, 0.75) AS q3
    FROM long WHERE part = 'train' AND x IS NOT NULL GROUP BY underlying, feature
),
every AS (
    SELECT s.underlying, s.trade_date, f.feature,
           CASE f.feature WHEN 'f_open' THEN s.f_open WHEN 'f_high' THEN s.f_high WHEN 'f_low' THEN s.f_low
                          WHEN 'f_close' THEN s.f_close ELSE s.f_volume END AS x
    FROM split s, (VALUES ('f_open'), ('f_high'), ('f_low'), ('f_close'), ('f_volume')) f(feature)
)
SELECT e.underlying, e.trade_date, e.feature,
       CASE WHEN q.q3 <> q.q1 THEN (e.x - q.med) / (q.q3 - q.q1) END AS scaled
FROM every e LEFT JOIN q ON q.underlying = e.underlying AND q.feature = e.feature
