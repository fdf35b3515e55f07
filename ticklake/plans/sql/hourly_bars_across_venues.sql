-- Hourly bars per symbol over all venues and intervals of the consolidated bars.
WITH bars AS (
    -- @consolidated
),
hourly AS (
    SELECT *, date_trunc('hour', bar_time) AS hour FROM bars
)
SELECT symbol, hour,
       arg_min(open, (bar_time, venue, interval_min)) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_min(close, (-epoch_us(bar_time), venue, interval_min)) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) FILTER (WHERE interval_min = 60) AS BIGINT) AS volume,
       CAST(count(DISTINCT venue) AS INTEGER) AS n_venues
FROM hourly GROUP BY symbol, hour
