SELECT store_id, start_date AS changed_on, prev AS old_address, address AS new_address FROM (
    SELECT store_id, start_date, address,
        lag(address) OVER (PARTITION BY store_id ORDER BY start_date, store_key) AS prev,
        row_number() OVER (PARTITION BY store_id ORDER BY start_date, store_key) AS rk
    FROM store_dim
) WHERE rk > 1 AND prev IS DISTINCT FROM address
