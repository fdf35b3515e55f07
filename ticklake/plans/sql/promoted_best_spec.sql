-- The best spec per ledger after replaying scored lines in order, replacing only on a strictly lower RMSE.
WITH lines AS (
    -- @typed_ledger
),
s AS (
    SELECT series_key, line_no, spec_key, rmse,
           min(rmse) OVER (PARTITION BY series_key ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
    FROM lines WHERE scored AND rmse IS NOT NULL
)
SELECT series_key, arg_min(spec_key, (rmse, line_no)) AS spec_key, min(rmse) AS rmse,
       arg_min(line_no, (rmse, line_no)) AS line_no,
       CAST(count(*) FILTER (WHERE prev_min IS NULL OR rmse < prev_min) AS INTEGER) AS changes
FROM s GROUP BY series_key
