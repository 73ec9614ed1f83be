WITH still_queued AS (
    SELECT patternid FROM pending_detections
    QUALIFY row_number() OVER (ORDER BY detectiontime, patternid) > count(*) OVER () // 50 * 50
)
SELECT *, count(*) AS row_count
FROM (
    SELECT 1 AS stage, 'audit' AS table_kind, status AS label
    FROM audit_log WHERE inserted_at < '2025-02-12 00:00:00+00'
    UNION ALL SELECT 1, 'queue', patternid FROM pending_detections
    UNION ALL SELECT 2, 'audit', status FROM audit_log
    UNION ALL SELECT 2, 'queue', patternid FROM still_queued
)
GROUP BY ALL
