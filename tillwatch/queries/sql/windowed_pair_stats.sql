SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_hours(hours // 24 * 24) AS window_start, merchant, customer,
       count(*) AS txn_count, avg(amount) AS avg_value
FROM silver JOIN loads USING (load_no)
WHERE hours // 24 * 24 + 24 > coalesce(watermark, 0) AND hours // 24 * 24 + 24 <= (SELECT max(hours) - 1 FROM silver)
GROUP BY ALL
