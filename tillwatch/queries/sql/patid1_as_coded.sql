SELECT min_txns, 'PatId1' AS patternid, 'UPGRADE' AS actiontype, customer, merchant, txn_count, avg_value
FROM ranked_pairs JOIN (VALUES (50000), (500)) AS sizes (min_txns) ON total_txns > min_txns
WHERE txn_percentile_desc >= 0.9 AND value_percentile <= 0.1
