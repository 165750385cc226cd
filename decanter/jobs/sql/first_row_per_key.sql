SELECT line_id, invoice_line_no, store
FROM (
    SELECT line_id, invoice_line_no, store,
        row_number() OVER (PARTITION BY invoice_line_no, store ORDER BY processed_timestamp, file_name, line_id) AS occ
    FROM staged_lines
)
WHERE occ = 1
