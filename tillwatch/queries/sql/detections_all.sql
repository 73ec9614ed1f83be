SELECT *, '2025-04-01 05:30:00' AS detectiontime, '2025-04-01_05:30:00' AS starttime FROM findings
