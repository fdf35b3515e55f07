-- Bands at z = 1 and z = 1.959964 standard errors around random-walk predictions.
-- alpha = 2 - 2*Phi(z): 0.31731050786291415 for z = 1 and 0.04999999819288482 for z = 1.959964.
WITH pred AS (
    -- @rw_predictions
),
zs AS (
    SELECT * FROM (VALUES (1.0::DOUBLE, 0.31731050786291415::DOUBLE),
                          (1.959964::DOUBLE, 0.04999999819288482::DOUBLE)) t(z, alpha)
)
SELECT p.symbol, p.trade_date, zs.z, p.yhat, p.se, p.yhat - zs.z * p.se AS lower, p.yhat + zs.z * p.se AS upper,
       zs.alpha
FROM pred p, zs WHERE p.yhat IS NOT NULL
