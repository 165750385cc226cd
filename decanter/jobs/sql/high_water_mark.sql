SELECT coalesce(max(processed_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM sales_fact
