WITH batches AS (
    SELECT 'WRITE_BATCH_' || (row_number() OVER (ORDER BY load_no) - 1) AS job_name, count(*) AS row_count
    FROM raw_transactions GROUP BY load_no
)
SELECT job_name, 'STARTED' AS status, row_count, '' AS error_message FROM batches
UNION ALL SELECT job_name, 'SUCCESS', 0, '' FROM batches
