SELECT patternid, actiontype, customer, merchant, min(load_no) AS first_load_no FROM findings_by_load GROUP BY ALL
