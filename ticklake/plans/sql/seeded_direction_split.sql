-- Train or test per futures session with a next-session close, by a seeded md5 bucket.
WITH rows AS (
    -- @futures_next
)
SELECT underlying, trade_date,
       CASE WHEN CAST(('0x' || substr(md5('729|' || underlying || '|' || strftime(trade_date, '%Y-%m-%d')), 1, 8))
                      AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS part
FROM rows WHERE close IS NOT NULL
