WITH silver AS (
    SELECT seq_no, load_no,
           replace(customer, '''', '') AS customer,
           replace(gender, '''', '') AS gender,
           replace(merchant, '''', '') AS merchant,
           replace(category, '''', '') AS category,
           CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(step, '\d{1,6}') THEN try_cast(step AS BIGINT) END AS hours
    FROM raw_transactions
),
pairs AS (
    SELECT merchant, customer, count(*) AS txn_count, round(avg(amount), 9) AS avg_value
    FROM silver GROUP BY ALL
),
ranked_pairs AS (
    SELECT *,
           percent_rank() OVER (PARTITION BY merchant ORDER BY txn_count) AS txn_percentile,
           percent_rank() OVER (PARTITION BY merchant ORDER BY txn_count DESC) AS txn_percentile_desc,
           percent_rank() OVER (PARTITION BY merchant ORDER BY avg_value NULLS FIRST) AS value_percentile,
           sum(txn_count) OVER (PARTITION BY merchant) AS total_txns
    FROM pairs WHERE merchant IS NOT NULL
),
genders AS (
    SELECT merchant,
           count(DISTINCT customer) FILTER (gender = 'M') AS m_customers,
           count(DISTINCT customer) FILTER (gender = 'F') AS f_customers
    FROM silver GROUP BY ALL
),
findings AS (
    SELECT 'PatId1' AS patternid, 'UPGRADE' AS actiontype, customer, merchant
    FROM ranked_pairs WHERE total_txns > 50000 AND txn_percentile >= 0.9 AND value_percentile <= 0.1
    UNION ALL
    SELECT 'PatId2', 'CHILD', customer, merchant FROM pairs WHERE txn_count >= 80 AND avg_value < 23
    UNION ALL
    SELECT 'PatId3', 'DEI-NEEDED', '', merchant FROM genders WHERE f_customers > 100 AND f_customers < m_customers
),
loads AS (
    SELECT load_no, lead(load_no) OVER (ORDER BY load_no) AS next_load_no,
           max(max(hours)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
    FROM silver GROUP BY load_no
),
silver_by_load AS (
    SELECT loads.load_no, customer, gender, merchant, amount FROM loads JOIN silver ON silver.load_no <= loads.load_no
),
pairs_by_load AS (
    SELECT load_no, merchant, customer, count(*) AS txn_count, round(avg(amount), 9) AS avg_value
    FROM silver_by_load GROUP BY ALL
),
findings_by_load AS (
    SELECT load_no, 'PatId1' AS patternid, 'UPGRADE' AS actiontype, customer, merchant
    FROM pairs_by_load WHERE merchant IS NOT NULL
    QUALIFY sum(txn_count) OVER (PARTITION BY load_no, merchant) > 50000
        AND percent_rank() OVER (PARTITION BY load_no, merchant ORDER BY txn_count) >= 0.9
        AND percent_rank() OVER (PARTITION BY load_no, merchant ORDER BY avg_value NULLS FIRST) <= 0.1
    UNION ALL
    SELECT load_no, 'PatId2', 'CHILD', customer, merchant FROM pairs_by_load WHERE txn_count >= 80 AND avg_value < 23
    UNION ALL
    SELECT load_no, 'PatId3', 'DEI-NEEDED', '', merchant FROM silver_by_load GROUP BY load_no, merchant
    HAVING count(DISTINCT customer) FILTER (gender = 'F')
           BETWEEN 101 AND count(DISTINCT customer) FILTER (gender = 'M') - 1
),
files AS (
    SELECT *, greatest(len(lines) - 1, 0) AS row_count
    FROM (
        SELECT *, [line FOR line IN string_split_regex(content, '\r?\n|\r$') IF trim(line, ' ') <> ''] AS lines
        FROM chunk_files
    )
),
file_lines AS (
    SELECT chunk_id, landed_at, line_no, line, [
               CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                    ELSE field END
               FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
           ] AS fields
    FROM (SELECT chunk_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
),
headers AS (
    SELECT chunk_id, landed_at, fields AS header, [lower(trim(field, ' ')) FOR field IN fields] AS names
    FROM file_lines WHERE line_no = 1
),
records AS (
    SELECT chunk_id, line, fields, names FROM file_lines JOIN headers USING (chunk_id) WHERE line_no > 1
),
bronze AS (
    SELECT chunk_id,
           nullif(fields[list_position(names, 'step')], '') AS step,
           nullif(fields[list_position(names, 'customer')], '') AS customer,
           nullif(fields[list_position(names, 'age')], '') AS age,
           nullif(fields[list_position(names, 'gender')], '') AS gender,
           nullif(fields[list_position(names, 'zipcodeori')], '') AS zipcodeori,
           nullif(fields[list_position(names, 'merchant')], '') AS merchant,
           nullif(fields[list_position(names, 'zipmerchant')], '') AS zipmerchant,
           nullif(fields[list_position(names, 'category')], '') AS category,
           nullif(fields[list_position(names, 'amount')], '') AS amount,
           nullif(fields[list_position(names, 'fraud')], '') AS fraud
    FROM records
),
typed_bronze AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(step, ' *[+-]?\d{1,18} *') THEN try_cast(step AS BIGINT) END AS step,
        CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(fraud, ' *[+-]?\d{1,18} *') THEN try_cast(fraud AS BIGINT) END AS fraud
    ) FROM bronze
),
stored_detections AS (
    SELECT patternid, actiontype, customer, merchant, detectiontime, starttime, false AS queued FROM gold_detections
    UNION ALL
    SELECT patternid, actiontype, customer, merchant, detectiontime, starttime, true FROM pending_detections
),
job_events AS (
    SELECT DISTINCT job_name, status, inserted_at, list_position(['STARTED', 'FAILURE', 'SUCCESS'], status) AS turn
    FROM audit_log WHERE status IN ('STARTED', 'FAILURE', 'SUCCESS')
)
