WITH cells AS (
    SELECT line_id, 'store' AS column_name, store AS value,
           coalesce(regexp_full_match(replace(store, '-', ''), '[0-9]+'), false) AS ok FROM staged_lines
    UNION ALL SELECT line_id, 'itemno', itemno,
           coalesce(regexp_full_match(replace(itemno, '-', ''), '[0-9]+'), false) FROM staged_lines
    UNION ALL SELECT line_id, 'vendor_no', vendor_no,
           coalesce(regexp_full_match(replace(vendor_no, '-', ''), '[0-9]+'), false) FROM staged_lines
    UNION ALL SELECT line_id, 'state_bottle_cost', state_bottle_cost,
           coalesce(regexp_full_match(regexp_replace(regexp_replace(state_bottle_cost, '\.', ''), '-', ''), '[0-9]+'),
                    false) FROM staged_lines
    UNION ALL SELECT line_id, 'state_bottle_retail', state_bottle_retail,
           coalesce(regexp_full_match(regexp_replace(regexp_replace(state_bottle_retail, '\.', ''), '-', ''), '[0-9]+'),
                    false) FROM staged_lines
)
SELECT line_id, column_name, value FROM cells WHERE NOT ok
