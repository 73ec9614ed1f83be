WITH cells AS (
    SELECT load_no, 'customer' AS column_name, customer AS cell, true AS valid FROM silver
    UNION ALL SELECT load_no, 'merchant', merchant, true FROM silver
    UNION ALL SELECT load_no, 'gender', gender, gender IN ('M', 'F') FROM silver
    UNION ALL SELECT raw.load_no, 'amount', raw.amount, silver.amount IS NOT NULL
              FROM raw_transactions AS raw JOIN silver USING (seq_no)
)
SELECT load_no, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') <> '' AND NOT valid) AS invalid_count,
       count(*) FILTER (trim(cell, ' ') <> '' AND valid) AS usable_count
FROM cells GROUP BY ALL
