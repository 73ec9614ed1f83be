WITH followed AS (
    SELECT *, lead(nullif(status, 'STARTED')) OVER job AS end_status,
           lead(if(status = 'STARTED', NULL, inserted_at)) OVER job AS ended_at
    FROM job_events WINDOW job AS (PARTITION BY job_name ORDER BY inserted_at, turn)
)
SELECT job_name, inserted_at AS started_at, coalesce(end_status, 'UNFINISHED') AS outcome, ended_at,
       epoch_us(ended_at) - epoch_us(inserted_at) AS duration_us
FROM followed WHERE status = 'STARTED'
