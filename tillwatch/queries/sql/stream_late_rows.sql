SELECT seq_no, load_no, merchant, TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_hours(hours) AS event_time,
       watermark - hours AS hours_behind
FROM silver JOIN loads USING (load_no) WHERE hours // 24 * 24 + 24 <= watermark
