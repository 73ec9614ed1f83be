SELECT merchant, count(*) AS total_txns, merchant IS NOT NULL AND count(*) > 50000 AS eligible
FROM silver GROUP BY merchant
