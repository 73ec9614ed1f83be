SELECT job_name, make_timestamp(epoch_us(inserted_at))::DATE AS audit_date, count(*) AS event_count,
       count(*) FILTER (status = 'STARTED') AS started_count,
       count(*) FILTER (status = 'SUCCESS') AS success_count,
       count(*) FILTER (status = 'FAILURE') AS failure_count,
       coalesce(sum(row_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_processed,
       failure_count / nullif(success_count + failure_count, 0) AS failure_rate
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY job_name, audit_date
