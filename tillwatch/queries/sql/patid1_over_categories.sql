WITH by_category AS (
    SELECT merchant, customer, category, count(*) AS txns, avg(amount) AS mean
    FROM silver WHERE merchant IS NOT NULL GROUP BY ALL
),
chosen AS (
    SELECT merchant, customer, sum(txns)::BIGINT AS txn_count, round(avg(mean), 9) AS avg_value,
           sum(txn_count) OVER (PARTITION BY merchant) AS total_txns
    FROM by_category GROUP BY merchant, customer
    QUALIFY percent_rank() OVER (PARTITION BY merchant ORDER BY txn_count) >= 0.9
        AND percent_rank() OVER (PARTITION BY merchant ORDER BY avg_value NULLS FIRST) <= 0.1
)
SELECT min_txns, 'PatId1' AS patternid, 'UPGRADE' AS actiontype, customer, merchant, txn_count, avg_value
FROM chosen JOIN (VALUES (50000), (500)) AS sizes (min_txns) ON total_txns > min_txns
