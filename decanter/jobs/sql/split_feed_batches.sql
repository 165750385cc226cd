SELECT line_id, batch, position FROM (
    SELECT line_id, position, CAST((position - 1) // 100000 + 1 AS BIGINT) AS batch
    FROM (SELECT line_id, CAST(row_number() OVER (ORDER BY processed_timestamp, file_name, line_id) AS BIGINT)
                 AS position FROM staged_lines)
)
WHERE batch BETWEEN 11 AND 14
