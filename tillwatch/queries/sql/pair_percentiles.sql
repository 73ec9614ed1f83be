SELECT * EXCLUDE (total_txns) FROM ranked_pairs
