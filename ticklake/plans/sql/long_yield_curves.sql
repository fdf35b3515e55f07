-- Yield curves as a long panel: one series per curve and tenor, nulls dropped.
WITH curves AS (
    SELECT DISTINCT * FROM yield_curves
),
long AS (
    UNPIVOT curves ON m1, m2, m3, m6, y1, y2, y3, y5, y7, y10, y20, y30 INTO NAME tenor VALUE value
),
years AS (
    SELECT * FROM (VALUES ('m1', 1.0 / 12), ('m2', 2.0 / 12), ('m3', 0.25), ('m6', 0.5), ('y1', 1.0),
                          ('y2', 2.0), ('y3', 3.0), ('y5', 5.0), ('y7', 7.0), ('y10', 10.0), ('y20', 20.0),
                          ('y30', 30.0)) t(tenor, tenor_years)
)
SELECT l.curve_id || '_' || lower(l.tenor) AS series_id, l.curve_id, l.tenor, y.tenor_years,
       l.curve_date AS ts, l.value
FROM long l JOIN years y ON y.tenor = l.tenor
WHERE l.value IS NOT NULL AND (isfinite(l.value) OR isinf(l.value))
