-- Raw score-ledger lines as typed spec and score rows with a canonical spec key.
WITH parsed AS (
    SELECT ledger_name AS series_key, line_no,
           regexp_extract_all(arima_order, '-?[0-9]+') AS ord,
           trim(trend) AS trend,
           CASE lower(trim(intercept)) WHEN 'true' THEN true WHEN 'false' THEN false END AS intercept,
           CASE lower(trim(date_feat)) WHEN 'true' THEN true WHEN 'false' THEN false END AS date_features,
           CASE lower(trim(fourier)) WHEN 'true' THEN true WHEN 'false' THEN false END AS fourier,
           CASE lower(trim(boxcox)) WHEN 'true' THEN true WHEN 'false' THEN false END AS boxcox,
           CASE lower(trim(log_transform)) WHEN 'true' THEN true WHEN 'false' THEN false END AS log,
           CASE lower(trim(scored)) WHEN 'true' THEN true WHEN 'false' THEN false END AS scored,
           list_transform(regexp_extract_all(coalesce(fourier_m, ''), '-?[0-9]+(\.[0-9]+)?'),
                          lambda s: CAST(round(CAST(s AS DOUBLE)) AS INTEGER)) AS ms,
           list_transform(regexp_extract_all(coalesce(fourier_k, ''), '-?[0-9]+(\.[0-9]+)?'),
                          lambda s: CAST(round(CAST(s AS DOUBLE)) AS INTEGER)) AS ks,
           TRY_CAST(nullif(trim(aic), '') AS DOUBLE) AS aic, TRY_CAST(nullif(trim(rmse), '') AS DOUBLE) AS rmse,
           TRY_CAST(nullif(trim(rmse_pc), '') AS DOUBLE) AS rmse_pc,
           TRY_CAST(nullif(trim(smape), '') AS DOUBLE) AS smape,
           TRY_CAST(nullif(trim(cv_time), '') AS DOUBLE) AS cv_time
    FROM score_ledgers
),
typed AS (
    SELECT *, CAST(ord[1] AS INTEGER) AS p, CAST(ord[2] AS INTEGER) AS d, CAST(ord[3] AS INTEGER) AS q,
           CASE WHEN coalesce(fourier, false)
                THEN list_transform(range(1, least(len(ms), len(ks)) + 1), lambda i: {'m': ms[i], 'k': ks[i]})
                ELSE [] END AS fourier_terms
    FROM parsed
)
SELECT series_key, line_no,
       concat_ws('|', concat_ws(',', p, d, q), trend,
                 CASE WHEN intercept THEN 'true' ELSE 'false' END,
                 CASE WHEN date_features THEN 'true' ELSE 'false' END,
                 array_to_string(list_transform(fourier_terms, lambda t: t.m || ':' || t.k), ';'),
                 CASE WHEN boxcox THEN 'true' ELSE 'false' END,
                 CASE WHEN log THEN 'true' ELSE 'false' END) AS spec_key,
       p, d, q, CAST(p + d + q AS INTEGER) AS mod_order, trend, intercept, date_features, fourier,
       CAST(fourier_terms AS STRUCT(m INTEGER, k INTEGER)[]) AS fourier_terms, boxcox, log, scored,
       aic, rmse, rmse_pc, smape, cv_time
FROM typed
