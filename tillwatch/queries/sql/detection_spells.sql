WITH sightings AS (
    SELECT DISTINCT patternid, merchant, customer, starttime,
           dense_rank() OVER (ORDER BY starttime)
           - dense_rank() OVER (PARTITION BY patternid, merchant, customer ORDER BY starttime) AS spell
    FROM gold_detections
)
SELECT patternid, merchant, customer, min(starttime) AS first_run, max(starttime) AS last_run, count(*) AS run_count,
       max(starttime) = (SELECT max(starttime) FROM gold_detections) AS ongoing
FROM sightings GROUP BY patternid, merchant, customer, spell
