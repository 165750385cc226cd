SELECT 'store' AS dimension, CAST(store_id AS VARCHAR) AS natural_key, count(*) AS rows
FROM store_dim WHERE is_active AND store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'item', itemno, count(*) FROM item_dim WHERE is_active AND itemno IS NOT NULL GROUP BY itemno HAVING count(*) > 1
UNION ALL
SELECT 'vendor', vendor_no, count(*) FROM vendor_dim WHERE is_active AND vendor_no IS NOT NULL
GROUP BY vendor_no HAVING count(*) > 1
UNION ALL
SELECT 'date', strftime(date, '%Y-%m-%d'), count(*) FROM date_dim WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
