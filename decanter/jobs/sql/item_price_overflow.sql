WITH {clean},
last AS (
    SELECT * FROM (
        SELECT itemno, state_bottle_cost, state_bottle_retail,
            row_number() OVER (PARTITION BY itemno ORDER BY processed_timestamp DESC, file_name DESC, line_id DESC) rk
        FROM clean
    ) WHERE rk = 1
),
cells AS (
    SELECT itemno, 'state_bottle_cost' AS column_name, state_bottle_cost AS value FROM last
    UNION ALL
    SELECT itemno, 'state_bottle_retail', state_bottle_retail FROM last
)
SELECT itemno, column_name, value FROM cells
WHERE value IS NOT NULL AND abs(try_cast(printf('%.2f', value) AS DECIMAL(38,2))) > 99999999.99
