WITH top AS (
    SELECT invoice_line_no FROM staged_lines WHERE invoice_line_no IS NOT NULL
    GROUP BY invoice_line_no ORDER BY count(*) DESC, invoice_line_no LIMIT 1
)
SELECT line_id, store, file_name, processed_timestamp FROM staged_lines
WHERE invoice_line_no = (SELECT invoice_line_no FROM top)
