SELECT line_id FROM staged_lines
WHERE state_bottle_cost IS NOT NULL AND state_bottle_cost NOT IN ({tokens})
  AND state_bottle_retail IS NOT NULL AND state_bottle_retail NOT IN ({tokens})
  AND sale_bottles IS NOT NULL AND sale_bottles NOT IN ({tokens})
  AND sale_dollars IS NOT NULL AND sale_dollars NOT IN ({tokens})
  AND sale_liters IS NOT NULL AND sale_liters NOT IN ({tokens})
  AND sale_gallons IS NOT NULL AND sale_gallons NOT IN ({tokens})
