SELECT chunk_id, row_count FROM files WHERE row_count > 0
