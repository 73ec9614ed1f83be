SELECT * EXCLUDE (file_name, rn, place, total),
       if(place // 50 < total // 50, place // 50, NULL) AS file_no,
       if(file_no >= 0, regexp_replace(replace(starttime, '_', 'T'), '[^A-Za-z0-9]', '', 'g'), NULL) AS run_stamp
FROM (
    SELECT *, count(*) OVER (PARTITION BY starttime) AS total, row_number() OVER (
        PARTITION BY starttime ORDER BY detectiontime, patternid, merchant NULLS FIRST, customer NULLS FIRST, actiontype
    ) - 1 AS place
    FROM gold_detections
)
