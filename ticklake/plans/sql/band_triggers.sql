-- Sell trigger (high above the z = 1 upper band) and buy trigger (low below the lower band);
-- neither on a symbol's first predicted row.
WITH pred AS (
    -- @rw_predictions
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS k
    FROM pred WHERE yhat IS NOT NULL
)
SELECT symbol, trade_date,
       k > 1 AND coalesce(high > yhat + se, false) AS sell_trigger,
       k > 1 AND coalesce(low < yhat - se, false) AS buy_trigger
FROM b
