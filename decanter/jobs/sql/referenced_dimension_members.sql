WITH {clean}
SELECT store_key, store_id FROM store_dim
WHERE is_active AND store_id IN (SELECT try_cast(store AS BIGINT) FROM clean WHERE regexp_full_match(store, '[0-9]+'))
