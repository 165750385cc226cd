WITH d AS (SELECT date_key, min(date) AS sale_date FROM date_dim WHERE date_key IS NOT NULL GROUP BY date_key),
f AS (SELECT sales_key, store, d.sale_date FROM sales_fact LEFT JOIN d USING (date_key)),
m AS (
    SELECT f.sales_key, s.store_key, s.city,
        row_number() OVER (PARTITION BY f.sales_key ORDER BY s.start_date, s.store_key) AS rk
    FROM f JOIN store_dim s ON s.store_id = f.store AND s.start_date <= f.sale_date
        AND (s.end_date IS NULL OR f.sale_date < s.end_date)
)
SELECT f.sales_key, f.sale_date, m.store_key AS store_key_at_sale, m.city AS city_at_sale
FROM f LEFT JOIN m ON m.sales_key = f.sales_key AND m.rk = 1
