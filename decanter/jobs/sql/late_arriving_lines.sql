SELECT line_id, sale_date, staged_on, CAST(staged_on - sale_date AS INTEGER) AS days_late
FROM (
    SELECT line_id,
        coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%m/%d/%Y'))::DATE AS sale_date,
        CAST(processed_timestamp AS DATE) AS staged_on
    FROM staged_lines
)
WHERE sale_date IS NOT NULL AND staged_on - sale_date > 31
