-- Limit prices off the z = 1 bands for offsets -0.5, 0, 0.5 and 1 percent, and whether each would fill.
WITH pred AS (
    -- @rw_predictions
),
lims AS (
    SELECT CAST(lim AS DOUBLE) AS lim FROM (VALUES (-0.5), (0.0), (0.5), (1.0)) t(lim)
),
b AS (
    SELECT p.symbol, p.trade_date, p.high, p.low, l.lim,
           (p.yhat + 1.0 * p.se) * (1.0 + l.lim / 100) AS sell_price,
           (p.yhat - 1.0 * p.se) * (1.0 - l.lim / 100) AS buy_price
    FROM pred p, lims l WHERE p.yhat IS NOT NULL
)
SELECT symbol, trade_date, lim, sell_price, coalesce(high > sell_price, false) AS sell_fill,
       buy_price, coalesce(low < buy_price, false) AS buy_fill
FROM b
