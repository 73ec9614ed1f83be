WITH ends AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY job_name ORDER BY inserted_at, turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_successes
    FROM job_events WHERE status <> 'STARTED'
)
SELECT job_name,
       min(inserted_at) FILTER (status = 'FAILURE') AS first_failed_at,
       max(inserted_at) FILTER (status = 'FAILURE') AS last_failed_at,
       count(*) FILTER (status = 'FAILURE') AS failure_count,
       min(inserted_at) FILTER (status = 'SUCCESS') AS recovered_at
FROM ends GROUP BY job_name, earlier_successes HAVING failure_count > 0
