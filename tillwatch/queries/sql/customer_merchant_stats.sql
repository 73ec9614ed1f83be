SELECT merchant, customer, count(*) AS txn_count, avg(amount) AS avg_value FROM silver GROUP BY ALL
