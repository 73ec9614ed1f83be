WITH own AS (SELECT count(*) // 50 AS files, count(*) % 50 AS remainder, '2025-04-01 05:30:00' AS run_at FROM findings),
queue AS (
    SELECT detectiontime FROM pending_detections
    UNION ALL
    SELECT run_at FROM (SELECT run_at, unnest(range(remainder)) FROM own)
),
drained AS (
    SELECT detectiontime, (SELECT files FROM own) + (row_number() OVER (ORDER BY detectiontime) - 1) // 50 AS file_no
    FROM queue
)
SELECT unnest(range(files)) AS file_no, 'direct' AS route, 50 AS row_count,
       run_at AS first_detected, run_at AS last_detected
FROM own
UNION ALL
SELECT file_no, 'drained', count(*), min(detectiontime), max(detectiontime)
FROM drained GROUP BY file_no HAVING count(*) = 50
