SELECT item_key, count(*) AS est_count FROM sales_fact GROUP BY item_key ORDER BY est_count DESC, item_key LIMIT 20
