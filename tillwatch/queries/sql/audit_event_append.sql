SELECT job_name, status, coalesce(chunk_id, '') AS chunk_id, coalesce(file_path, '') AS file_path,
       coalesce(row_count, 0)::BIGINT AS row_count, coalesce(error_message, '') AS error_message, inserted_at
FROM audit_log
