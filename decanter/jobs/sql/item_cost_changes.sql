SELECT itemno, start_date AS changed_on, old_cost, state_bottle_cost AS new_cost,
    CASE WHEN old_cost <> 0 THEN (CAST(state_bottle_cost AS DOUBLE) - CAST(old_cost AS DOUBLE))
                                  / CAST(old_cost AS DOUBLE) * 100 END AS pct_change
FROM (
    SELECT itemno, start_date, state_bottle_cost,
        lag(state_bottle_cost) OVER (PARTITION BY itemno ORDER BY start_date, item_key) AS old_cost
    FROM item_dim
) WHERE old_cost IS NOT NULL AND state_bottle_cost IS NOT NULL AND old_cost <> state_bottle_cost
