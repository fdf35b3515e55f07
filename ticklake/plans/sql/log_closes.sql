-- Natural log of each clean close and the round trip back.
WITH clean AS (
    -- @clean_daily
)
SELECT symbol, trade_date, CASE WHEN close > 0 THEN ln(close) END AS log_close,
       exp(CASE WHEN close > 0 THEN ln(close) END) AS back
FROM clean WHERE close IS NOT NULL
