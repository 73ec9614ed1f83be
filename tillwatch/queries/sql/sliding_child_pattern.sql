SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_hours((hours // 168 - weeks_back) * 168) AS window_start,
       merchant, customer, count(*) AS txn_count, round(avg(amount), 9) AS avg_value
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM silver WHERE hours IS NOT NULL)
GROUP BY window_start, merchant, customer HAVING txn_count >= 80 AND avg_value < 23
