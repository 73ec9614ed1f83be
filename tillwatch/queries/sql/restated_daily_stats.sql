SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_hours(hours // 24 * 24) AS window_start, merchant, customer,
       count(*) FILTER (hours // 24 * 24 + 24 <= watermark) AS late_count,
       count(*) AS txn_count, avg(amount) AS avg_value
FROM silver JOIN loads USING (load_no)
GROUP BY ALL HAVING late_count > 0
