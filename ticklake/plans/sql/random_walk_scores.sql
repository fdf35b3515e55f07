-- RMSE, RMSE% of the training mean, SMAPE and MAE of random-walk predictions on each series' test part.
WITH pred AS (
    -- @rw_predictions
),
parts AS (
    SELECT *, row_index < round_even(0.8 * n_rows, 0) AS is_train FROM pred
),
train_mean AS (
    SELECT symbol, avg(close) AS m FROM parts WHERE is_train GROUP BY symbol
)
SELECT p.symbol, CAST(count(*) AS BIGINT) AS n, sqrt(avg((yhat - close) * (yhat - close))) AS rmse,
       100 * sqrt(avg((yhat - close) * (yhat - close))) / any_value(t.m) AS rmse_pc,
       avg(CASE WHEN abs(yhat) + abs(close) = 0 THEN 0 ELSE 200 * abs(yhat - close) / (abs(yhat) + abs(close)) END)
           AS smape,
       avg(abs(yhat - close)) AS mae
FROM parts p JOIN train_mean t ON t.symbol = p.symbol
WHERE NOT p.is_train AND p.yhat IS NOT NULL
GROUP BY p.symbol
