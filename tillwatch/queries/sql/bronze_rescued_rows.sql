SELECT chunk_id, line AS raw_line, len(fields)::INT AS field_count, len(names)::INT AS header_count,
       if(len(fields) < len(names), 'too_few', 'too_many') AS reason
FROM records WHERE len(fields) <> len(names)
