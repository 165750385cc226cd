SELECT f.sales_key, d.date AS sale_date, d.year, d.quarter, d.month, d.weekday, f.store, s.city, s.county,
    i.itemno, i.im_desc, i.category_name, v.vendor_no, v.vendor_name, f.revenue, f.cost, f.profit,
    f.total_bottles_sold AS bottles, f.total_volume_sold_in_liters AS liters
FROM sales_fact f
LEFT JOIN (SELECT DISTINCT * FROM date_dim) d USING (date_key)
LEFT JOIN store_dim s USING (store_key)
LEFT JOIN item_dim i USING (item_key)
LEFT JOIN vendor_dim v USING (vendor_key)
