WITH {clean},
dated AS (
    SELECT *, CASE WHEN regexp_full_match(store, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   THEN try_cast(trim(store) AS DOUBLE) END AS num
    FROM clean WHERE date IS NOT NULL
),
sk AS (SELECT store_id, count(*) AS n FROM store_dim WHERE is_active GROUP BY store_id HAVING count(*) > 1),
ik AS (SELECT itemno, count(*) AS n FROM item_dim WHERE is_active GROUP BY itemno HAVING count(*) > 1),
vk AS (SELECT vendor_no, count(*) AS n FROM vendor_dim WHERE is_active GROUP BY vendor_no HAVING count(*) > 1)
SELECT 'store' AS dimension, CAST(sk.store_id AS VARCHAR) AS natural_key, CAST(sk.n AS BIGINT) AS active_versions,
       CAST(count(*) AS BIGINT) AS lines
FROM dated JOIN sk ON sk.store_id = CAST(dated.num AS BIGINT) AND dated.num = floor(dated.num) GROUP BY 1, 2, 3
UNION ALL
SELECT 'item', ik.itemno, ik.n, count(*) FROM dated JOIN ik ON ik.itemno = dated.itemno GROUP BY 1, 2, 3
UNION ALL
SELECT 'vendor', vk.vendor_no, vk.n, count(*) FROM dated JOIN vk ON vk.vendor_no = dated.vendor_no GROUP BY 1, 2, 3
