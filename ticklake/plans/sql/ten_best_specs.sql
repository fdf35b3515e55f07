-- The ten lowest-RMSE scored specs of each ledger.
WITH cur AS (
    -- @current_ledger
),
r AS (
    SELECT series_key, spec_key, rmse, aic,
           CAST(row_number() OVER (PARTITION BY series_key ORDER BY rmse, spec_key) AS INTEGER) AS rank
    FROM cur WHERE scored AND rmse IS NOT NULL
)
SELECT series_key, rank, spec_key, rmse, aic FROM r WHERE rank <= 10
