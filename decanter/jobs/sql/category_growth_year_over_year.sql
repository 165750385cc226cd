WITH d AS (SELECT DISTINCT ON (date_key) date_key, year FROM date_dim WHERE date_key IS NOT NULL),
i AS (SELECT DISTINCT ON (item_key) item_key, category_name FROM item_dim WHERE item_key IS NOT NULL),
y AS (
    SELECT i.category_name, d.year, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue
    FROM sales_fact f JOIN d USING (date_key) LEFT JOIN i USING (item_key)
    GROUP BY 1, 2
)
SELECT a.category_name, a.year, a.revenue, b.revenue AS prev_revenue,
    CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.year = a.year - 1
