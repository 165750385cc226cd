SELECT line_id FROM staged_lines ORDER BY processed_timestamp DESC, file_name DESC, line_id DESC LIMIT 100000
