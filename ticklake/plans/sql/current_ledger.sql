-- One current row per ledger and spec: the first scored line, else the first line.
WITH lines AS (
    -- @typed_ledger
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_key, spec_key
                                 ORDER BY CASE WHEN coalesce(scored, false) THEN 0 ELSE 1 END, line_no) AS rk,
           min(line_no) OVER (PARTITION BY series_key, spec_key) AS first_line,
           CAST(count(*) OVER (PARTITION BY series_key, spec_key) AS INTEGER) AS n_lines
    FROM lines
)
SELECT series_key, spec_key, line_no AS kept_line, first_line, n_lines, coalesce(scored, false) AS scored,
       aic, rmse, rmse_pc, smape
FROM ranked WHERE rk = 1
