WITH {clean},
k AS (
    SELECT 'date' AS kind, strftime(date, '%Y-%m-%d') AS value FROM clean
    UNION ALL SELECT 'store', store FROM clean
    UNION ALL SELECT 'item', itemno FROM clean
    UNION ALL SELECT 'vendor', vendor_no FROM clean
)
SELECT kind, value, CAST(count(*) AS BIGINT) AS lines FROM k WHERE value IS NOT NULL GROUP BY kind, value
