SELECT merchant, customer, count(*) AS txn_count, count(amount) AS amount_count, sum(amount) AS amount_sum,
       avg(amount) AS avg_value, max(load_no) AS last_load_no
FROM silver GROUP BY ALL
