WITH {clean}
SELECT line_id FROM (
    SELECT line_id, state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters, sale_gallons,
        CASE WHEN regexp_full_match(pack, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(pack) AS DOUBLE) END AS pack_num,
        CASE WHEN regexp_full_match(bottle_volume_ml, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(bottle_volume_ml) AS DOUBLE) END AS volume_num
    FROM clean
)
WHERE coalesce(pack_num > 1 AND volume_num > 1 AND state_bottle_cost > 1 AND state_bottle_retail > 1
      AND sale_bottles > 1 AND sale_dollars > 1 AND sale_liters > 1 AND sale_gallons > 1, false)
