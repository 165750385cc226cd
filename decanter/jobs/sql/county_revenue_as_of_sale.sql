WITH d AS (SELECT date_key, min(date) AS sale_date FROM date_dim WHERE date_key IS NOT NULL GROUP BY date_key),
f AS (SELECT sales_key, store, revenue, total_bottles_sold, d.sale_date FROM sales_fact JOIN d USING (date_key)),
m AS (
    SELECT f.sales_key, s.county,
        row_number() OVER (PARTITION BY f.sales_key ORDER BY s.start_date, s.store_key) AS rk
    FROM f JOIN store_dim s ON s.store_id = f.store AND s.start_date <= f.sale_date
        AND (s.end_date IS NULL OR f.sale_date < s.end_date)
)
SELECT m.county, CAST(year(f.sale_date) AS BIGINT) AS year, CAST(quarter(f.sale_date) AS BIGINT) AS quarter,
    CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(f.total_bottles_sold) AS BIGINT) AS bottles
FROM f LEFT JOIN m ON m.sales_key = f.sales_key AND m.rk = 1
GROUP BY 1, 2, 3
