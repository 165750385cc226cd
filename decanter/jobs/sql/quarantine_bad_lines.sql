WITH {clean},
dk AS (SELECT date, min(date_key) AS date_key FROM date_dim WHERE date IS NOT NULL AND date_key IS NOT NULL
       GROUP BY date),
sk AS (SELECT store_id, count(*) AS n FROM store_dim WHERE is_active GROUP BY store_id),
ik AS (SELECT itemno, count(*) AS n FROM item_dim WHERE is_active GROUP BY itemno),
vk AS (SELECT vendor_no, count(*) AS n FROM vendor_dim WHERE is_active GROUP BY vendor_no),
lines AS (
    SELECT m.*,
        CASE WHEN regexp_full_match(store, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                  AND try_cast(trim(store) AS DOUBLE) = floor(try_cast(trim(store) AS DOUBLE))
             THEN try_cast(try_cast(trim(store) AS DOUBLE) AS BIGINT) END AS store_no
    FROM measured m
),
flags AS (
    SELECT l.line_id,
        l.date IS NULL AS undated,
        coalesce(sk.n, 0) > 1 AS store_fanout,
        coalesce(ik.n, 0) > 1 AS item_fanout,
        coalesce(vk.n, 0) > 1 AS vendor_fanout,
        try_cast(printf('%.2f', coalesce(revenue, -1.0)) AS DECIMAL(10,2)) IS NULL
        OR try_cast(printf('%.2f', coalesce(profit, -1.0)) AS DECIMAL(10,2)) IS NULL
        OR try_cast(printf('%.2f', coalesce(cost, -1.0)) AS DECIMAL(10,2)) IS NULL
        OR try_cast(printf('%.2f', coalesce(total_volume_sold_in_liters, -1.0)) AS DECIMAL(10,2)) IS NULL
        OR try_cast(printf('%.2f', coalesce(average_bottle_price, -1.0)) AS DECIMAL(10,2)) IS NULL
        OR try_cast(printf('%.2f', coalesce(volume_per_bottle_sold, -1.0)) AS DECIMAL(10,2)) IS NULL AS overflow
    FROM lines l LEFT JOIN sk ON sk.store_id = l.store_no
        LEFT JOIN ik ON ik.itemno = l.itemno LEFT JOIN vk ON vk.vendor_no = l.vendor_no
),
listed AS (
    SELECT line_id, list_sort(list_filter([
        CASE WHEN item_fanout THEN 'item_fanout' END, CASE WHEN overflow THEN 'overflow' END,
        CASE WHEN store_fanout THEN 'store_fanout' END, CASE WHEN undated THEN 'undated' END,
        CASE WHEN vendor_fanout THEN 'vendor_fanout' END], lambda x: x IS NOT NULL)) AS reasons
    FROM flags
)
SELECT line_id, reasons FROM listed WHERE len(reasons) > 0
