WITH runs AS (
    SELECT starttime, count(*) AS detection_count, (sum(count(*) % 50) OVER (ORDER BY starttime))::BIGINT AS ever_queued
    FROM gold_detections GROUP BY starttime
)
SELECT starttime, detection_count, detection_count // 50 AS direct_files,
       ever_queued // 50 - (ever_queued - detection_count % 50) // 50 AS drained_files, ever_queued % 50 AS queued_after
FROM runs
