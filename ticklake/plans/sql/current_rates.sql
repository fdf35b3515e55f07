-- Current rates: per series and date the latest publication, the number of
-- distinct publications, and whether their values differ (null counts as a value).
WITH distinct_rows AS (
    SELECT DISTINCT series_code, obs_date, value, published_at FROM rate_observations
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_code, obs_date
                                 ORDER BY published_at DESC, value DESC NULLS LAST) AS rn,
           CAST(count(*) OVER (PARTITION BY series_code, obs_date) AS INTEGER) AS versions
    FROM distinct_rows
),
value_sets AS (
    SELECT series_code, obs_date, count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS n_values
    FROM distinct_rows GROUP BY series_code, obs_date
)
SELECT r.series_code, r.obs_date, r.value, r.published_at, r.versions, v.n_values > 1 AS revised
FROM ranked r JOIN value_sets v ON r.series_code = v.series_code AND r.obs_date = v.obs_date
WHERE r.rn = 1
