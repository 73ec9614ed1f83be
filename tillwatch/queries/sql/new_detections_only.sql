SELECT * FROM findings WHERE NOT EXISTS (
    FROM stored_detections AS known WHERE known.patternid = findings.patternid
    AND known.merchant IS NOT DISTINCT FROM findings.merchant AND known.customer IS NOT DISTINCT FROM findings.customer
)
