-- Recurring equity holidays and the equity (EQ) and bond (BD) session
-- calendars from 1993-01-01 through 2021-12-31, as common table expressions.
years AS (
    SELECT CAST(y AS INTEGER) AS y FROM range(1993, 2022) t(y)
),
easter_parts AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years
),
easter_more AS (
    SELECT y, a, b, c, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM easter_parts
),
easter_h AS (
    SELECT y, a, e, i, k, (19 * a + b - d - (b - f + 1) // 3 + 15) % 30 AS h FROM easter_more
),
easter_l AS (
    SELECT y, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM easter_h
),
easter AS (
    SELECT y, make_date(y, CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31 AS INTEGER),
                        CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31 + 1 AS INTEGER)) AS easter_day
    FROM easter_l
),
holidays AS (
    SELECT CASE isodow(make_date(y, 1, 1)) WHEN 6 THEN NULL WHEN 7 THEN make_date(y, 1, 2)
                ELSE make_date(y, 1, 1) END AS date FROM years
    UNION ALL
    SELECT CASE WHEN y >= 1998 THEN make_date(y, 1, 1) + CAST((8 - isodow(make_date(y, 1, 1))) % 7 + 14 AS INTEGER) END
    FROM years
    UNION ALL
    SELECT make_date(y, 2, 1) + CAST((8 - isodow(make_date(y, 2, 1))) % 7 + 14 AS INTEGER) FROM years
    UNION ALL
    SELECT easter_day - 2 FROM easter
    UNION ALL
    SELECT make_date(y, 5, 31) - CAST((isodow(make_date(y, 5, 31)) - 1) % 7 AS INTEGER) FROM years
    UNION ALL
    SELECT CASE isodow(make_date(y, 7, 4)) WHEN 6 THEN make_date(y, 7, 3) WHEN 7 THEN make_date(y, 7, 5)
                ELSE make_date(y, 7, 4) END FROM years
    UNION ALL
    SELECT make_date(y, 9, 1) + CAST((8 - isodow(make_date(y, 9, 1))) % 7 AS INTEGER) FROM years
    UNION ALL
    SELECT make_date(y, 11, 1) + CAST((11 - isodow(make_date(y, 11, 1))) % 7 + 21 AS INTEGER) FROM years
    UNION ALL
    SELECT CASE isodow(make_date(y, 12, 25)) WHEN 6 THEN make_date(y, 12, 24) WHEN 7 THEN make_date(y, 12, 26)
                ELSE make_date(y, 12, 25) END FROM years
),
days AS (
    SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '1993-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) t(d)
),
eq_off AS (
    SELECT date FROM holidays WHERE date IS NOT NULL
    UNION
    SELECT closure_date FROM exchange_closures WHERE market = 'EQ' AND kind = 'closed'
),
bd_off AS (
    SELECT date FROM holidays WHERE date IS NOT NULL
    UNION
    SELECT closure_date FROM exchange_closures WHERE market = 'BD' AND kind = 'closed'
),
eq_cal AS (
    SELECT date, open_day AS is_trading_day,
           CAST(SUM(CAST(open_day AS INTEGER)) OVER (ORDER BY date) AS INTEGER) AS day_no
    FROM (SELECT d.date, isodow(d.date) <= 5 AND o.date IS NULL AS open_day
          FROM days d LEFT JOIN eq_off o ON d.date = o.date)
),
eq_sessions AS (
    SELECT date, day_no FROM eq_cal WHERE is_trading_day
),
bd_cal AS (
    SELECT date, open_day AS is_trading_day,
           CAST(SUM(CAST(open_day AS INTEGER)) OVER (ORDER BY date) AS INTEGER) AS day_no
    FROM (SELECT d.date, isodow(d.date) <= 5 AND o.date IS NULL AS open_day
          FROM days d LEFT JOIN bd_off o ON d.date = o.date)
),
bd_sessions AS (
    SELECT date, day_no FROM bd_cal WHERE is_trading_day
)
