-- Rate values rounded half to even at three significant figures; zero and non-finite values unchanged.
SELECT series_code, obs_date, published_at, value,
       round_even(value * mag, 0) / mag AS rounded
FROM (
    SELECT *, CASE WHEN isfinite(value) AND value <> 0 THEN pow(10.0, 2 - floor(log10(abs(value)))) ELSE 1.0 END AS mag
    FROM rate_observations WHERE value IS NOT NULL
)
