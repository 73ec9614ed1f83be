SELECT merchant, (row_number() OVER (PARTITION BY merchant ORDER BY load_no, seq_no) - 1)::INT AS milestone,
       seq_no, load_no
FROM silver WHERE merchant IS NOT NULL QUALIFY milestone IN (500, 5000, 50000)
