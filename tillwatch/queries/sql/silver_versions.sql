SELECT row_number() OVER (ORDER BY load_no) - 1 AS batch_no, count(*) AS added_rows,
       (sum(count(*)) OVER (ORDER BY load_no))::BIGINT AS total_rows
FROM silver GROUP BY load_no
