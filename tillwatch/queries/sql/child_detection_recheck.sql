SELECT found.merchant, found.customer, coalesce(pairs.txn_count, 0) AS txn_count, avg_value,
       CASE WHEN pairs.txn_count IS NULL THEN 'inactive' WHEN pairs.txn_count < 80 THEN 'too_few'
            WHEN avg_value IS NULL THEN 'no_amounts' WHEN avg_value >= 23 THEN 'too_high' ELSE 'holds' END AS verdict
FROM (SELECT DISTINCT merchant, customer FROM gold_detections WHERE patternid = 'PatId2') AS found
LEFT JOIN pairs ON pairs.merchant IS NOT DISTINCT FROM found.merchant
               AND pairs.customer IS NOT DISTINCT FROM found.customer
