WITH failures AS (
    SELECT DISTINCT *, translate(regexp_extract(coalesce(error_message, ''), '^[^\r\n]*'),
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS first_line
    FROM audit_log WHERE status = 'FAILURE'
)
SELECT trim(regexp_replace(regexp_replace(first_line, '[0-9]+', '#', 'g'), ' +', ' ', 'g'), ' ') AS signature,
       count(*) AS failure_count, count(DISTINCT job_name) AS job_count,
       min(inserted_at) AS first_seen, max(inserted_at) AS last_seen
FROM failures GROUP BY signature
