SELECT chunk_id, first_value(chunk_id) OVER (PARTITION BY content ORDER BY landed_at, chunk_id) AS original_chunk_id,
       landed_at, row_count
FROM files WHERE row_count > 0 QUALIFY chunk_id <> original_chunk_id
