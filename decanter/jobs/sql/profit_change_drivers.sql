WITH yearly AS (
    SELECT i.category_name, i.itemno, d.year, coalesce(sum(f.profit), 0) AS p, coalesce(sum(f.total_bottles_sold), 0) AS b
    FROM sales_fact f
    JOIN item_dim i USING (item_key)
    JOIN (SELECT DISTINCT date_key, year FROM date_dim WHERE year IS NOT NULL) d USING (date_key)
    GROUP BY ALL
), pairs AS (
    SELECT
        CASE WHEN a.year IS NULL THEN z.category_name ELSE a.category_name END AS category_name,
        coalesce(a.year, z.year + 1) AS year, coalesce(z.p, 0) AS p0, coalesce(a.p, 0) AS p1,
        coalesce(z.b, 0)::DOUBLE AS b0, coalesce(a.b, 0)::DOUBLE AS b1, z.year IS NOT NULL AS had, a.year IS NOT NULL AS has
    FROM yearly a FULL JOIN yearly z
        ON coalesce(a.category_name, '<none>') = coalesce(z.category_name, '<none>')
        AND coalesce(a.itemno::VARCHAR, '<none>') = coalesce(z.itemno::VARCHAR, '<none>') AND a.year = z.year + 1
)
SELECT category_name, year::BIGINT AS year, sum(p0)::DECIMAL(20,2) AS profit_before, sum(p1)::DECIMAL(20,2) AS profit_after,
    round(sum(CASE WHEN b0 > 0 AND b1 > 0 THEN (b1 - b0) * p0::DOUBLE / b0 ELSE 0 END), 4) AS volume_effect,
    round(sum(CASE WHEN b0 > 0 AND b1 > 0 THEN (p1::DOUBLE / b1 - p0::DOUBLE / b0) * b1 ELSE 0 END), 4) AS margin_effect,
    round(sum(CASE WHEN b0 > 0 AND b1 > 0 THEN 0 ELSE (p1 - p0)::DOUBLE END), 4) AS range_effect
FROM pairs GROUP BY category_name, year HAVING bool_or(had) AND bool_or(has)
