WITH d AS (SELECT DISTINCT ON (date_key) date_key, year FROM date_dim WHERE date_key IS NOT NULL),
v AS (SELECT DISTINCT ON (vendor_key) vendor_key, vendor_no FROM vendor_dim WHERE vendor_key IS NOT NULL),
per AS (
    SELECT d.year, v.vendor_no, CAST(sum(f.profit) AS DECIMAL(20,2)) AS profit
    FROM sales_fact f JOIN d USING (date_key) JOIN v USING (vendor_key)
    GROUP BY 1, 2
)
SELECT year, rank, vendor_no, profit FROM (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY profit DESC, vendor_no) AS INTEGER) AS rank,
        vendor_no, profit
    FROM per
) WHERE rank <= 10
