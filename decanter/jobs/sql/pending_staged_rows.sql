SELECT line_id, file_name, processed_timestamp FROM staged_lines
WHERE processed_timestamp > (SELECT coalesce(max(processed_timestamp), TIMESTAMP '1900-01-01') FROM sales_fact)
