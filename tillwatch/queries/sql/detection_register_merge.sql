SELECT patternid, merchant, customer, min(detectiontime) AS first_seen, max(detectiontime) AS last_seen,
       count(DISTINCT starttime) AS run_count,
       CASE WHEN bool_and(queued) THEN 'inserted' WHEN bool_or(queued) THEN 'updated' ELSE 'kept' END AS outcome
FROM stored_detections GROUP BY patternid, merchant, customer
