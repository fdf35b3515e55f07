-- Width of 95% random-walk bands relative to the prediction, over all predicted rows and on the first.
WITH pred AS (
    -- @rw_predictions
),
b AS (
    SELECT *, 2 * 1.959964 * se AS width,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS k
    FROM pred WHERE yhat IS NOT NULL
)
SELECT symbol, 100 * avg(width) / avg(yhat) AS width_pc,
       100 * any_value(width) FILTER (WHERE k = 1) / any_value(prev) FILTER (WHERE k = 1) AS first_width_pc
FROM b GROUP BY symbol
