SELECT 'date_key' AS key_column, date_key AS key_value, count(*) AS fact_rows FROM sales_fact
WHERE date_key IS NOT NULL AND date_key <> -1
  AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = sales_fact.date_key) GROUP BY date_key
UNION ALL
SELECT 'store_key', store_key, count(*) FROM sales_fact
WHERE store_key IS NOT NULL AND store_key <> -1
  AND NOT EXISTS (SELECT 1 FROM store_dim d WHERE d.store_key = sales_fact.store_key) GROUP BY store_key
UNION ALL
SELECT 'item_key', item_key, count(*) FROM sales_fact
WHERE item_key IS NOT NULL AND item_key <> -1
  AND NOT EXISTS (SELECT 1 FROM item_dim d WHERE d.item_key = sales_fact.item_key) GROUP BY item_key
UNION ALL
SELECT 'vendor_key', vendor_key, count(*) FROM sales_fact
WHERE vendor_key IS NOT NULL AND vendor_key <> -1
  AND NOT EXISTS (SELECT 1 FROM vendor_dim d WHERE d.vendor_key = sales_fact.vendor_key) GROUP BY vendor_key
