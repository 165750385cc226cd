WITH {clean}
SELECT line_id, revenue, cost, profit, total_bottles_sold, total_volume_sold_in_liters,
       profit_margin, average_bottle_price, volume_per_bottle_sold
FROM measured
