SELECT load_no, count(*) AS row_count, count(DISTINCT customer) AS customer_count,
       count(DISTINCT merchant) AS merchant_count, count(amount) AS amount_count, sum(amount) AS amount_sum
FROM silver GROUP BY load_no
