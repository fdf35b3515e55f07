-- Readable model labels with the symbol and field encoded in each ledger name.
WITH lines AS (
    -- @typed_ledger
)
SELECT series_key, line_no, split_part(series_key, '_', 1) AS symbol,
       upper(left(regexp_extract(series_key, '''([^'']*)''', 1), 1))
           || lower(substr(regexp_extract(series_key, '''([^'']*)''', 1), 2)) AS field,
       'ARIMA(' || p || ',' || d || ',' || q || ') trend=' || trend
           || CASE WHEN date_features THEN ' +date' ELSE '' END
           || CASE WHEN fourier THEN ' +fourier' ELSE '' END
           || CASE WHEN boxcox THEN ' +boxcox' ELSE '' END
           || CASE WHEN log THEN ' +log' ELSE '' END AS label
FROM lines
