-- Missing values (null or NaN) per symbol and bar column of the raw intraday rows.
WITH cols AS (
    SELECT symbol, 'open' AS column_name, open AS v FROM intraday_quotes
    UNION ALL SELECT symbol, 'high', high FROM intraday_quotes
    UNION ALL SELECT symbol, 'low', low FROM intraday_quotes
    UNION ALL SELECT symbol, 'close', close FROM intraday_quotes
    UNION ALL SELECT symbol, 'volume', CAST(volume AS DOUBLE) FROM intraday_quotes
)
SELECT symbol, column_name,
       CAST(count(*) FILTER (WHERE v IS NULL OR NOT (isfinite(v) OR isinf(v))) AS BIGINT) AS nulls,
       CAST(count(*) AS BIGINT) AS rows
FROM cols GROUP BY symbol, column_name
