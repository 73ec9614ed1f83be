WITH remaining AS (
    FROM silver WHERE load_no != 3
),
remaining_pairs AS (
    SELECT merchant, customer, count(*) AS txn_count, round(avg(amount), 9) AS avg_value FROM remaining GROUP BY ALL
),
afterwards AS (
    SELECT 'PatId1' AS patternid, 'UPGRADE' AS actiontype, customer, merchant
    FROM remaining_pairs WHERE merchant IS NOT NULL
    QUALIFY sum(txn_count) OVER (PARTITION BY merchant) > 50000
        AND percent_rank() OVER (PARTITION BY merchant ORDER BY txn_count) >= 0.9
        AND percent_rank() OVER (PARTITION BY merchant ORDER BY avg_value NULLS FIRST) <= 0.1
    UNION ALL
    SELECT 'PatId2', 'CHILD', customer, merchant FROM remaining_pairs WHERE txn_count >= 80 AND avg_value < 23
    UNION ALL
    SELECT 'PatId3', 'DEI-NEEDED', '', merchant FROM remaining GROUP BY merchant
    HAVING count(DISTINCT customer) FILTER (gender = 'F')
           BETWEEN 101 AND count(DISTINCT customer) FILTER (gender = 'M') - 1
)
SELECT *, 'kept' AS outcome FROM (FROM findings INTERSECT FROM afterwards)
UNION ALL SELECT *, 'withdrawn' FROM (FROM findings EXCEPT FROM afterwards)
UNION ALL SELECT *, 'raised' FROM (FROM afterwards EXCEPT FROM findings)
