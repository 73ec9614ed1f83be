SELECT 'PatId2' AS patternid, 'CHILD' AS actiontype, customer, merchant, txn_count, avg_value
FROM pairs WHERE txn_count >= 80 AND avg_value < 23
