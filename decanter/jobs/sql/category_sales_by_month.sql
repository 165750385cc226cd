WITH d AS (SELECT DISTINCT ON (date_key) date_key, year, month FROM date_dim WHERE date_key IS NOT NULL),
i AS (SELECT DISTINCT ON (item_key) item_key, category_name FROM item_dim WHERE item_key IS NOT NULL)
SELECT i.category_name, d.year, d.month, CAST(sum(f.total_bottles_sold) AS BIGINT) AS bottles,
    CAST(sum(f.total_volume_sold_in_liters) AS DECIMAL(20,2)) AS liters,
    CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue
FROM sales_fact f JOIN d USING (date_key) LEFT JOIN i USING (item_key)
GROUP BY 1, 2, 3
