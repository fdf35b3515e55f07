-- Equity calendar with the running session number.
WITH
-- @calendar
SELECT date, is_trading_day, day_no FROM eq_cal
