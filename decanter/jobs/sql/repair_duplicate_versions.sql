WITH keep AS (
    SELECT store_id, store_key FROM (
        SELECT store_id, store_key,
            row_number() OVER (PARTITION BY store_id ORDER BY start_date, store_key) AS rk
        FROM store_dim WHERE is_active
    ) WHERE rk = 1
)
SELECT d.* FROM store_dim d
WHERE NOT d.is_active OR d.store_key IN (SELECT store_key FROM keep)
