SELECT line_id, invoice_line_no, store, occurrences
FROM (
    SELECT line_id, invoice_line_no, store, count(*) OVER (PARTITION BY invoice_line_no, store) AS occurrences
    FROM staged_lines
)
WHERE occurrences > 1
