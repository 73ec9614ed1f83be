SELECT job_name, inserted_at AS started_at, inserted_at + INTERVAL 30 SECOND AS deadline
FROM job_events AS starts
WHERE status = 'STARTED' AND deadline < (SELECT max(inserted_at) FROM audit_log) AND NOT EXISTS (
    FROM job_events AS ends WHERE ends.job_name = starts.job_name AND ends.status <> 'STARTED'
    AND ends.inserted_at BETWEEN starts.inserted_at AND starts.inserted_at + INTERVAL 30 SECOND
)
