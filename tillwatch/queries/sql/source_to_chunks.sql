SELECT chunk_no, count(*) AS row_count, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no, 'SUCCESS' AS status
FROM (SELECT seq_no, (row_number() OVER (ORDER BY seq_no) - 1) // 10000 AS chunk_no FROM raw_transactions)
GROUP BY chunk_no
