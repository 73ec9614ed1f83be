WITH kept AS (
    SELECT patternid, actiontype, customer, merchant, detectiontime, starttime FROM gold_detections
    QUALIFY row_number() OVER (PARTITION BY patternid, merchant, customer
                               ORDER BY detectiontime, starttime, actiontype) = 1
)
SELECT * EXCLUDE (place, total), if(place // 50 < total // 50, place // 50, NULL) AS file_no
FROM (
    SELECT *, count(*) OVER () AS total,
           row_number() OVER (ORDER BY detectiontime, patternid, merchant NULLS FIRST, customer NULLS FIRST) - 1
               AS place
    FROM kept
)
