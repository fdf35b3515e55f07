-- Weekday indicators (Monday = dow_0) and day of month of every clean daily bar.
WITH clean AS (
    -- @clean_daily
)
SELECT symbol, trade_date,
       CAST(isodow(trade_date) = 1 AS INTEGER) AS dow_0, CAST(isodow(trade_date) = 2 AS INTEGER) AS dow_1,
       CAST(isodow(trade_date) = 3 AS INTEGER) AS dow_2, CAST(isodow(trade_date) = 4 AS INTEGER) AS dow_3,
       CAST(isodow(trade_date) = 5 AS INTEGER) AS dow_4, CAST(isodow(trade_date) = 6 AS INTEGER) AS dow_5,
       CAST(isodow(trade_date) = 7 AS INTEGER) AS dow_6, CAST(dayofmonth(trade_date) AS INTEGER) AS day_of_month
FROM clean
