-- Pairwise-complete correlations between the tenors of each yield curve, for levels and daily changes.
WITH curves AS (
    SELECT DISTINCT * FROM yield_curves
),
long AS (
    UNPIVOT curves ON m1, m2, m3, m6, y1, y2, y3, y5, y7, y10, y20, y30 INTO NAME tenor VALUE v
),
levels AS (
    SELECT c.curve_id, c.curve_date, t.tenor,
           (SELECT l.v FROM long l WHERE l.curve_id = c.curve_id AND l.curve_date = c.curve_date
                                    AND l.tenor = t.tenor) AS v
    FROM (SELECT DISTINCT curve_id, curve_date FROM curves) c,
         (VALUES ('m1'), ('m2'), ('m3'), ('m6'), ('y1'), ('y2'), ('y3'), ('y5'), ('y7'), ('y10'), ('y20'),
                 ('y30')) t(tenor)
),
both_kinds AS (
    SELECT curve_id, curve_date, tenor, 'level' AS kind,
           CASE WHEN isfinite(v) OR isinf(v) THEN v END AS v FROM levels
    UNION ALL
    SELECT curve_id, curve_date, tenor, 'diff',
           (CASE WHEN isfinite(v) OR isinf(v) THEN v END)
           - lag(CASE WHEN isfinite(v) OR isinf(v) THEN v END) OVER (PARTITION BY curve_id, tenor ORDER BY curve_date)
    FROM levels
),
pairs AS (
    SELECT a.curve_id, a.kind, a.tenor AS a, b.tenor AS b, a.v AS x, b.v AS y
    FROM both_kinds a JOIN both_kinds b
      ON a.curve_id = b.curve_id AND a.kind = b.kind AND a.curve_date = b.curve_date AND a.tenor <> b.tenor
)
SELECT curve_id, kind, a, b, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2
                 OR var_pop(x) FILTER (WHERE y IS NOT NULL) = 0 OR var_pop(y) FILTER (WHERE x IS NOT NULL) = 0
            THEN NULL ELSE corr(x, y) END AS corr
FROM pairs GROUP BY curve_id, kind, a, b
