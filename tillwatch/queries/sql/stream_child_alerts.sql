WITH running AS (
    SELECT merchant, customer, seq_no, count(*) OVER so_far AS txn_count, round(avg(amount) OVER so_far, 9) AS avg_value
    FROM silver WINDOW so_far AS (PARTITION BY merchant, customer ORDER BY load_no, seq_no)
)
SELECT * FROM running WHERE txn_count >= 80 AND avg_value < 23
QUALIFY txn_count = min(txn_count) OVER (PARTITION BY merchant, customer)
