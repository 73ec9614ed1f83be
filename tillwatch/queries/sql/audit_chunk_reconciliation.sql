WITH reported AS (
    SELECT chunk_id, bool_or(status = 'SUCCESS') AS succeeded,
           first(row_count ORDER BY inserted_at DESC, row_count DESC NULLS LAST) FILTER (status = 'SUCCESS') AS latest
    FROM audit_log WHERE chunk_id <> '' GROUP BY chunk_id
)
SELECT chunk_id, row_count AS landed_rows, latest::BIGINT AS reported_rows,
       CASE WHEN row_count IS NULL THEN if(succeeded, 'lost', 'failed')
            WHEN succeeded THEN if(row_count = latest, 'match', 'mismatch') ELSE 'unreported' END AS verdict
FROM files FULL JOIN reported USING (chunk_id)
