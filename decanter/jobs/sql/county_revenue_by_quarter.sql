WITH d AS (SELECT DISTINCT ON (date_key) date_key, year, quarter FROM date_dim WHERE date_key IS NOT NULL),
s AS (SELECT DISTINCT ON (store_key) store_key, county FROM store_dim WHERE store_key IS NOT NULL)
SELECT s.county, d.year, d.quarter, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue,
    CAST(sum(f.total_bottles_sold) AS BIGINT) AS bottles
FROM sales_fact f JOIN d USING (date_key) LEFT JOIN s USING (store_key)
GROUP BY 1, 2, 3
