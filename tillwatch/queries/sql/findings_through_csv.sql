WITH through_csv AS (
    SELECT if(raw.merchant = '', NULL, silver.merchant) AS merchant,
           if(raw.customer = '', NULL, silver.customer) AS customer, silver.gender, silver.amount
    FROM raw_transactions AS raw JOIN silver USING (seq_no)
),
csv_pairs AS (
    SELECT merchant, customer, count(*) AS txn_count, round(avg(amount), 9) AS avg_value FROM through_csv GROUP BY ALL
)
SELECT 'PatId1' AS patternid, 'UPGRADE' AS actiontype, customer, merchant FROM csv_pairs WHERE merchant IS NOT NULL
QUALIFY sum(txn_count) OVER (PARTITION BY merchant) > 50000
    AND percent_rank() OVER (PARTITION BY merchant ORDER BY txn_count) >= 0.9
    AND percent_rank() OVER (PARTITION BY merchant ORDER BY avg_value NULLS FIRST) <= 0.1
UNION ALL
SELECT 'PatId2', 'CHILD', customer, merchant FROM csv_pairs WHERE txn_count >= 80 AND avg_value < 23
UNION ALL
SELECT 'PatId3', 'DEI-NEEDED', '', merchant FROM through_csv GROUP BY merchant
HAVING count(DISTINCT customer) FILTER (gender = 'F') BETWEEN 101 AND count(DISTINCT customer) FILTER (gender = 'M') - 1
