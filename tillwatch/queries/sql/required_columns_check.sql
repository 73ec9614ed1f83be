WITH checked AS (
    SELECT chunk_id, row_count,
           [name FOR name IN ['amount', 'customer', 'gender', 'merchant']
            IF NOT list_contains(coalesce(names, []), name)] AS missing
    FROM files LEFT JOIN headers USING (chunk_id)
)
SELECT chunk_id, coalesce(array_to_string(missing, ','), '') AS missing_columns, len(missing) = 0 AS accepted, row_count
FROM checked
