SELECT file_name, count(*) AS row_count,
       count(DISTINCT (patternid, actiontype, customer, merchant, detectiontime, starttime)) AS distinct_count,
       count(DISTINCT starttime) AS run_count, count(rn) > 0 AS has_rn, row_count = 50 AND distinct_count = 50 AS sound
FROM gold_detections GROUP BY file_name
