SELECT min_txns, merchant, total_txns::BIGINT AS total_txns, count(*) AS pair_count,
       min(txn_count) FILTER (txn_percentile >= 0.9) AS count_cutoff,
       max(avg_value) FILTER (value_percentile <= 0.1) AS value_cutoff
FROM ranked_pairs JOIN (VALUES (50000), (500)) AS sizes(min_txns) ON total_txns > min_txns
GROUP BY ALL
