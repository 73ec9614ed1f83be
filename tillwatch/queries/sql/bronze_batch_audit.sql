WITH batches AS (
    SELECT 'WRITE_BATCH_' || (row_number() OVER (ORDER BY week) - 1) AS job_name, sum(row_count)::BIGINT AS row_count
    FROM (SELECT date_trunc('week', landed_at) AS week, row_count FROM files) GROUP BY week
)
SELECT job_name, 'STARTED' AS status, row_count, '' AS error_message FROM batches
UNION ALL SELECT job_name, 'SUCCESS', 0, '' FROM batches
