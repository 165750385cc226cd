WITH v AS (
    SELECT 'store' AS dimension, CAST(store_id AS VARCHAR) AS k, store_key AS sk, start_date, end_date, is_active
    FROM store_dim WHERE store_id IS NOT NULL
    UNION ALL SELECT 'item', itemno, item_key, start_date, end_date, is_active FROM item_dim WHERE itemno IS NOT NULL
    UNION ALL SELECT 'vendor', vendor_no, vendor_key, start_date, end_date, is_active FROM vendor_dim
    WHERE vendor_no IS NOT NULL
),
per_key AS (
    SELECT dimension, k, count(*) FILTER (WHERE is_active) AS active,
        bool_or(end_date IS NOT NULL AND end_date < start_date) AS inverted,
        bool_or((is_active AND end_date IS NOT NULL) OR (NOT is_active AND end_date IS NULL)) AS mismatch
    FROM v GROUP BY dimension, k
),
overlapping AS (
    SELECT DISTINCT a.dimension, a.k FROM v a JOIN v b
      ON a.dimension = b.dimension AND a.k = b.k AND a.sk < b.sk
     AND greatest(a.start_date, b.start_date)
         < least(coalesce(a.end_date, DATE '9999-12-31'), coalesce(b.end_date, DATE '9999-12-31'))
)
SELECT dimension, k AS natural_key, 'no_active' AS problem FROM per_key WHERE active = 0
UNION ALL SELECT dimension, k, 'many_active' FROM per_key WHERE active > 1
UNION ALL SELECT dimension, k, 'overlap' FROM overlapping
UNION ALL SELECT dimension, k, 'inverted' FROM per_key WHERE inverted
UNION ALL SELECT dimension, k, 'flag_mismatch' FROM per_key WHERE mismatch
