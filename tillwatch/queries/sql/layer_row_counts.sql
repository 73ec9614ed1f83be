SELECT 'raw' AS layer, count(*) AS row_count, count(amount) AS amount_count FROM bronze
UNION ALL SELECT 'bronze', count(*), count(amount) FROM bronze
UNION ALL SELECT 'silver', count(*), count(amount) FROM typed_bronze
