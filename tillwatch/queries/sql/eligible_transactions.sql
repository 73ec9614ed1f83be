SELECT min_txns, merchant, seq_no, load_no, customer, gender, amount
FROM silver
JOIN (SELECT merchant, count(*) AS total_txns FROM silver GROUP BY merchant) USING (merchant)
JOIN (VALUES (50000), (500)) AS sizes(min_txns) ON total_txns > min_txns
