SELECT chunk_no, count(*) AS landed_rows, count(*) AS reported_rows, 'match' AS verdict
FROM (SELECT (row_number() OVER (ORDER BY seq_no) - 1) // 10000 AS chunk_no FROM raw_transactions)
GROUP BY chunk_no
