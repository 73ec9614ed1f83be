WITH named AS (SELECT chunk_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS name FROM headers),
cells AS (
    SELECT chunk_id, column_no, name, nullif(fields[column_no], '') AS cell
    FROM named LEFT JOIN records USING (chunk_id)
)
SELECT chunk_id, column_no::INT AS column_no, trim(name, ' ') AS column_name, count(cell) AS value_count,
       CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d{1,18} *')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)) FILTER (cell IS NOT NULL)
                THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY chunk_id, column_no, name
