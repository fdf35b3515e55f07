-- One row per call or put contract quote of every option chain, with expiry date and mid price.
WITH expiries AS (
    SELECT underlying, quote_date, unnest(data) AS e FROM option_chains
),
sides AS (
    SELECT underlying, quote_date, e.expiration_date AS exp_text, 'call' AS side, unnest(e.options.call) AS k
    FROM expiries
    UNION ALL
    SELECT underlying, quote_date, e.expiration_date, 'put', unnest(e.options.put) FROM expiries
)
SELECT underlying, quote_date, CAST(try_strptime(exp_text, '%Y-%m-%d') AS DATE) AS expiration_date, side,
       k.contract_name, k.strike, k.last_price, k.bid, k.ask, (k.bid + k.ask) / 2 AS mid, k.volume,
       k.open_interest, k.implied_vol,
       CAST(CAST(try_strptime(exp_text, '%Y-%m-%d') AS DATE) - quote_date AS INTEGER) AS days_to_expiry
FROM sides
