SELECT merchant, gender, count(DISTINCT customer) AS customer_count FROM silver GROUP BY ALL
