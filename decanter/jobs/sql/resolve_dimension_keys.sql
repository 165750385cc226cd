WITH {clean},
dk AS (SELECT date, min(date_key) AS date_key FROM date_dim WHERE date IS NOT NULL AND date_key IS NOT NULL
       GROUP BY date),
sk AS (SELECT store_id, count(*) AS n, min(store_key) AS k FROM store_dim WHERE is_active GROUP BY store_id),
ik AS (SELECT itemno, count(*) AS n, min(item_key) AS k FROM item_dim WHERE is_active GROUP BY itemno),
vk AS (SELECT vendor_no, count(*) AS n, min(vendor_key) AS k FROM vendor_dim WHERE is_active GROUP BY vendor_no),
lines AS (
    SELECT line_id, date, itemno, vendor_no,
        coalesce(try_cast(trunc(CASE WHEN regexp_full_match(store,
            '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(store) AS DOUBLE) END)
            AS BIGINT), -1) AS store_no
    FROM clean WHERE date IS NOT NULL
)
SELECT l.line_id, coalesce(dk.date_key, -1) AS date_key,
    CASE WHEN sk.n IS NULL THEN -1 WHEN sk.n = 1 THEN sk.k END AS store_key,
    CASE WHEN ik.n IS NULL THEN -1 WHEN ik.n = 1 THEN ik.k END AS item_key,
    CASE WHEN vk.n IS NULL THEN -1 WHEN vk.n = 1 THEN vk.k END AS vendor_key
FROM lines l LEFT JOIN dk ON dk.date = l.date LEFT JOIN sk ON sk.store_id = l.store_no
    LEFT JOIN ik ON ik.itemno = l.itemno LEFT JOIN vk ON vk.vendor_no = l.vendor_no
