WITH new AS (
    SELECT l.path, regexp_extract(l.path, '([^/]*)$', 1) AS file_name, l.landed_at FROM landed_files l
    WHERE starts_with(path, 'input/') AND ends_with(path, '.csv')
      AND NOT EXISTS (SELECT 1 FROM file_ledger g
                      WHERE g.file_name = regexp_extract(l.path, '([^/]*)$', 1) OR g.file_name = l.path)
)
SELECT file_name,
    greatest((SELECT max(landed_at) FROM new), (SELECT max(processed_timestamp) FROM staged_lines))
        AS processed_timestamp
FROM new
