WITH named AS (SELECT DISTINCT chunk_id, landed_at, unnest(names) AS column_name FROM headers)
SELECT column_name,
       column_name NOT IN ('step', 'customer', 'age', 'gender', 'zipcodeori', 'merchant', 'zipmerchant',
                           'category', 'amount', 'fraud') AS added,
       count(DISTINCT chunk_id) AS file_count, min(landed_at) AS first_landed_at,
       count(nullif(fields[list_position(names, column_name)], '')) AS value_count
FROM named LEFT JOIN records USING (chunk_id) WHERE column_name <> '' GROUP BY column_name
