WITH settings AS (
    SELECT txn_threshold, unnest([15, 23, 30]) AS value_threshold
    FROM unnest([20, 40, 80, 120, 160]) AS t (txn_threshold)
)
SELECT txn_threshold, value_threshold, count(pairs.txn_count) AS pair_count, count(DISTINCT merchant) AS merchant_count,
       count(DISTINCT customer) AS customer_count, coalesce(sum(pairs.txn_count), 0)::BIGINT AS txn_count
FROM settings LEFT JOIN pairs ON pairs.txn_count >= txn_threshold AND avg_value < value_threshold
GROUP BY txn_threshold, value_threshold
