SELECT line_id FROM staged_lines ORDER BY processed_timestamp, file_name, line_id LIMIT 100000
