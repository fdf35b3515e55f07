-- Every candidate spec (p + q <= 1, d in {0, 1}; no constant, or a constant with trend c, t or ct)
-- for every ledger, classed new, registered or scored against the current ledger.
WITH cur AS (
    -- @current_ledger
),
orders AS (
    SELECT p, d, q FROM range(0, 2) a(p), range(0, 2) b(d), range(0, 2) c(q) WHERE p + q <= 1
),
trends AS (
    SELECT * FROM (VALUES ('n', 'false'), ('c', 'true'), ('t', 'true'), ('ct', 'true')) t(trend, intercept)
),
grid AS (
    SELECT p || ',' || d || ',' || q || '|' || trend || '|' || intercept || '|false||false|false' AS spec_key
    FROM orders, trends
),
cands AS (
    SELECT DISTINCT s.ledger_name AS series_key, g.spec_key FROM score_ledgers s, grid g
)
SELECT c.series_key, c.spec_key,
       CASE WHEN cur.scored THEN 'scored' WHEN cur.scored IS NOT NULL THEN 'registered' ELSE 'new' END AS status,
       coalesce(NOT cur.scored, true) AS pending
FROM cands c LEFT JOIN cur ON cur.series_key = c.series_key AND cur.spec_key = c.spec_key
