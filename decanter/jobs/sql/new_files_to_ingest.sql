SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landed_files l
WHERE starts_with(path, 'input/') AND ends_with(path, '.csv')
  AND NOT EXISTS (SELECT 1 FROM file_ledger g
                  WHERE g.file_name = regexp_extract(l.path, '([^/]*)$', 1) OR g.file_name = l.path)
