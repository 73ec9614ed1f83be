SELECT * EXCLUDE (place, total), if(place // 50 < total // 50, place // 50, NULL) AS file_no
FROM (
    SELECT *, count(*) OVER () AS total, row_number() OVER (
        ORDER BY detectiontime, patternid, merchant NULLS FIRST, customer NULLS FIRST, starttime, actiontype
    ) - 1 AS place
    FROM pending_detections
)
