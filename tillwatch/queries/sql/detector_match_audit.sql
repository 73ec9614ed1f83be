SELECT load_no, patternid, count(actiontype) AS match_count
FROM (SELECT load_no, unnest(['PatId1', 'PatId2', 'PatId3']) AS patternid FROM loads)
LEFT JOIN findings_by_load USING (load_no, patternid)
GROUP BY ALL
