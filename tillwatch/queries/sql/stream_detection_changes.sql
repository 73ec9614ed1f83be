WITH held_before AS (
    SELECT next_load_no AS load_no, patternid, actiontype, customer, merchant
    FROM findings_by_load JOIN loads USING (load_no) WHERE next_load_no IS NOT NULL
)
SELECT *, 'raised' AS change_type FROM (FROM findings_by_load EXCEPT FROM held_before)
UNION ALL SELECT *, 'withdrawn' FROM (FROM held_before EXCEPT FROM findings_by_load)
