SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, size_bytes FROM landed_files
WHERE starts_with(path, 'input/') AND ends_with(path, '.csv')
