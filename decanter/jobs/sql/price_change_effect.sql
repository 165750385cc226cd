WITH changes AS (
    SELECT item_key, itemno, start_date AS changed_on, state_bottle_retail AS new_price,
        lag(state_bottle_retail) OVER (PARTITION BY itemno ORDER BY start_date, item_key) AS old_price
    FROM item_dim WHERE itemno IS NOT NULL
), sales AS (
    SELECT i.itemno, d.date, f.total_bottles_sold AS bottles
    FROM sales_fact f JOIN (SELECT DISTINCT date_key, date FROM date_dim WHERE date IS NOT NULL) d USING (date_key)
    LEFT JOIN item_dim i USING (item_key)
), effects AS (
    SELECT item_key, c.itemno, changed_on, old_price, new_price,
        CAST(coalesce(sum(bottles) FILTER (s.date < changed_on), 0) AS BIGINT) AS bottles_before,
        CAST(coalesce(sum(bottles) FILTER (s.date >= changed_on), 0) AS BIGINT) AS bottles_after
    FROM changes c LEFT JOIN sales s ON s.itemno = c.itemno AND s.date >= changed_on - 90 AND s.date < changed_on + 90
    WHERE old_price <> new_price AND changed_on + 89 <= (SELECT max(date) FROM sales)
    GROUP BY ALL
)
SELECT *, CASE WHEN bottles_before <> 0 AND old_price <> 0
    THEN (CAST(bottles_after AS DOUBLE) - bottles_before) / bottles_before
         / ((CAST(new_price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE)) END AS elasticity
FROM effects
