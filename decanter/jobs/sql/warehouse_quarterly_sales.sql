WITH d AS (SELECT DISTINCT ON (date_key) date_key, year, quarter FROM date_dim WHERE date_key IS NOT NULL)
SELECT d.year, d.quarter, printf('%d-Q%d', d.year, d.quarter) AS period,
    CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(20,2)) AS profit,
    CAST(sum(f.total_bottles_sold) AS BIGINT) AS bottles, CAST(count(*) AS BIGINT) AS facts
FROM sales_fact f JOIN d USING (date_key)
GROUP BY 1, 2, 3 ORDER BY 1, 2
