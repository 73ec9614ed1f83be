SELECT * FROM findings_by_load
