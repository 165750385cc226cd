WITH {clean},
dk AS (SELECT date, min(date_key) AS date_key FROM date_dim WHERE date IS NOT NULL AND date_key IS NOT NULL
       GROUP BY date),
sk AS (SELECT store_id, count(*) AS n, min(store_key) AS k FROM store_dim WHERE is_active GROUP BY store_id),
ik AS (SELECT itemno, count(*) AS n, min(item_key) AS k FROM item_dim WHERE is_active GROUP BY itemno),
vk AS (SELECT vendor_no, count(*) AS n, min(vendor_key) AS k FROM vendor_dim WHERE is_active GROUP BY vendor_no),
lines AS (
    SELECT m.*,
        coalesce(try_cast(trunc(CASE WHEN regexp_full_match(store,
            '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(store) AS DOUBLE) END)
            AS BIGINT), -1) AS store_no
    FROM measured m WHERE date IS NOT NULL
),
keyed AS (
    SELECT l.*, coalesce(dk.date_key, -1) AS date_key,
        CASE WHEN sk.n IS NULL THEN -1 WHEN sk.n = 1 THEN sk.k END AS store_key,
        CASE WHEN ik.n IS NULL THEN -1 WHEN ik.n = 1 THEN ik.k END AS item_key,
        CASE WHEN vk.n IS NULL THEN -1 WHEN vk.n = 1 THEN vk.k END AS vendor_key,
        try_cast(printf('%.2f', coalesce(revenue, -1.0)) AS DECIMAL(10,2)) AS d_revenue,
        try_cast(printf('%.2f', coalesce(profit, -1.0)) AS DECIMAL(10,2)) AS d_profit,
        try_cast(printf('%.2f', coalesce(cost, -1.0)) AS DECIMAL(10,2)) AS d_cost,
        try_cast(printf('%.2f', coalesce(total_volume_sold_in_liters, -1.0)) AS DECIMAL(10,2)) AS d_volume,
        try_cast(printf('%.2f', least(greatest(coalesce(profit_margin, -1.0), -999.99), 999.99))
                 AS DECIMAL(5,2)) AS d_margin,
        try_cast(printf('%.2f', coalesce(average_bottle_price, -1.0)) AS DECIMAL(10,2)) AS d_price,
        try_cast(printf('%.2f', coalesce(volume_per_bottle_sold, -1.0)) AS DECIMAL(10,2)) AS d_per_bottle,
        coalesce(try_cast(trunc(total_bottles_sold) AS BIGINT), -1) AS d_bottles
    FROM lines l LEFT JOIN dk ON dk.date = l.date LEFT JOIN sk ON sk.store_id = l.store_no
        LEFT JOIN ik ON ik.itemno = l.itemno LEFT JOIN vk ON vk.vendor_no = l.vendor_no
)
SELECT invoice_line_no, store_no AS store, date_key, store_key, item_key, vendor_key,
    d_revenue AS revenue, d_profit AS profit, d_cost AS cost, d_bottles AS total_bottles_sold,
    d_volume AS total_volume_sold_in_liters, d_margin AS profit_margin, d_price AS average_bottle_price,
    d_per_bottle AS volume_per_bottle_sold,
    (SELECT max(processed_timestamp) FROM staged_lines) AS processed_timestamp
FROM keyed
WHERE store_key IS NOT NULL AND item_key IS NOT NULL AND vendor_key IS NOT NULL
  AND d_revenue IS NOT NULL AND d_profit IS NOT NULL AND d_cost IS NOT NULL AND d_volume IS NOT NULL
  AND d_price IS NOT NULL AND d_per_bottle IS NOT NULL
