SELECT line_id, invoice_line_no, store, CAST(occurrence AS INTEGER) AS occurrence
FROM (
    SELECT line_id, invoice_line_no, store,
        row_number() OVER (PARTITION BY invoice_line_no, store ORDER BY processed_timestamp, file_name, line_id)
            AS occurrence
    FROM staged_lines
)
WHERE occurrence > 1
