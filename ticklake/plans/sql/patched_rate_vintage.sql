-- First published vintage per rate observation, replaced by the latest value published more than a day late.
WITH obs AS (
    SELECT series_code, obs_date, published_at,
           CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value,
           published_at > CAST(obs_date AS TIMESTAMPTZ) + INTERVAL 1 DAY AS late
    FROM rate_observations
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY series_code, obs_date ORDER BY published_at, value NULLS FIRST) AS first_rk,
           row_number() OVER (PARTITION BY series_code, obs_date ORDER BY late DESC, published_at DESC,
                                                                       value DESC NULLS LAST) AS late_rk
    FROM obs
)
SELECT b.series_code, b.obs_date, CASE WHEN p.late THEN p.value ELSE b.value END AS value,
       coalesce(p.late, false) AS patched
FROM ranked b JOIN ranked p ON p.series_code = b.series_code AND p.obs_date = b.obs_date AND p.late_rk = 1
WHERE b.first_rk = 1
