-- Rate panel: latest publication per series and date; Treasury series on
-- bond sessions with gaps filled linearly by row position, other series on
-- every calendar day with gaps kept.
WITH
-- @calendar
,
obs AS (
    SELECT series_code, obs_date, published_at,
           CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value
    FROM rate_observations
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_code, obs_date
                                 ORDER BY published_at DESC, value DESC NULLS LAST) AS rn
    FROM obs
),
kept AS (
    SELECT series_code, obs_date, value, published_at AS as_of FROM ranked WHERE rn = 1
),
tsy_kept AS (
    SELECT k.* FROM kept k JOIN bd_sessions s ON k.obs_date = s.date WHERE starts_with(k.series_code, 'TSY')
),
tsy_bounds AS (
    SELECT series_code, min(obs_date) AS a, max(obs_date) AS b FROM tsy_kept GROUP BY series_code
),
tsy_grid AS (
    SELECT t.series_code, s.date AS obs_date, k.value, k.as_of,
           row_number() OVER (PARTITION BY t.series_code ORDER BY s.date) AS pos
    FROM tsy_bounds t JOIN bd_sessions s ON s.date BETWEEN t.a AND t.b
    LEFT JOIN tsy_kept k ON k.series_code = t.series_code AND k.obs_date = s.date
),
tsy_nb AS (
    SELECT *,
        last_value(value IGNORE NULLS) OVER fw AS pv, last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp,
        last_value(value IGNORE NULLS) OVER bw AS nv, last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np
    FROM tsy_grid
    WINDOW fw AS (PARTITION BY series_code ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bw AS (PARTITION BY series_code ORDER BY obs_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
other_kept AS (
    SELECT * FROM kept WHERE NOT starts_with(series_code, 'TSY')
),
other_bounds AS (
    SELECT series_code, min(obs_date) AS a, max(obs_date) AS b FROM other_kept GROUP BY series_code
),
other_days AS (
    SELECT o.series_code, CAST(d AS DATE) AS obs_date
    FROM other_bounds o, range(CAST(o.a AS TIMESTAMP), CAST(o.b AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT series_code, obs_date,
       CASE WHEN value IS NOT NULL THEN value WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
            ELSE (nv - pv) / (np - pp) * (pos - pp) + pv END AS value,
       as_of
FROM tsy_nb
UNION ALL
SELECT d.series_code, d.obs_date, k.value, k.as_of
FROM other_days d LEFT JOIN other_kept k ON k.series_code = d.series_code AND k.obs_date = d.obs_date
