WITH {clean},
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(store, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   THEN try_cast(trim(store) AS DOUBLE) END AS num
    FROM clean
),
inc AS (
    SELECT * FROM (
        SELECT CAST(num AS BIGINT) AS store_id, address, city, zipcode, county_number, county,
            row_number() OVER (PARTITION BY CAST(num AS BIGINT)
                               ORDER BY processed_timestamp DESC, file_name DESC, line_id DESC) AS rk
        FROM keyed WHERE num IS NOT NULL AND num = floor(num)
    ) WHERE rk = 1
),
act AS (SELECT * FROM store_dim WHERE is_active),
ids AS (SELECT store_id FROM inc UNION SELECT store_id FROM act)
SELECT ids.store_id,
    CASE WHEN EXISTS (SELECT 1 FROM inc WHERE inc.store_id = ids.store_id)
              AND EXISTS (SELECT 1 FROM act WHERE act.store_id = ids.store_id) THEN 'both'
         WHEN EXISTS (SELECT 1 FROM inc WHERE inc.store_id = ids.store_id) THEN 'incoming_only'
         ELSE 'current_only' END AS membership,
    coalesce(EXISTS (SELECT 1 FROM inc JOIN act ON inc.store_id = act.store_id WHERE inc.store_id = ids.store_id
        AND (inc.address IS DISTINCT FROM act.address OR inc.city IS DISTINCT FROM act.city
             OR inc.zipcode IS DISTINCT FROM act.zipcode OR inc.county_number IS DISTINCT FROM act.county_number
             OR inc.county IS DISTINCT FROM act.county)), false) AS changed
FROM ids
