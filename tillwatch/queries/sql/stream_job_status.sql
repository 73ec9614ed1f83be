SELECT job_name, last(job_events.status ORDER BY inserted_at, turn) AS status, max(inserted_at) AS status_at,
       max(inserted_at) FILTER (job_events.status = 'SUCCESS') AS last_success_at,
       max(inserted_at) FILTER (job_events.status = 'FAILURE') AS last_failure_at
FROM job_events GROUP BY job_name
