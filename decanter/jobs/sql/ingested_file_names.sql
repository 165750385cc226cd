SELECT file_name, min(processed_timestamp) AS first_processed, CAST(count(*) AS BIGINT) AS entries
FROM file_ledger WHERE file_name IS NOT NULL GROUP BY file_name
