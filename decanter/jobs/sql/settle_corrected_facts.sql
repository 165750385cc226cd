SELECT * FROM sales_fact
QUALIFY row_number() OVER (PARTITION BY invoice_line_no, store ORDER BY processed_timestamp DESC NULLS LAST, sales_key DESC) = 1
