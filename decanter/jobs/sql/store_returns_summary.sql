SELECT store, CAST(count(*) FILTER (WHERE total_bottles_sold < 0) AS BIGINT) AS return_lines,
    CAST(sum(-total_bottles_sold) FILTER (WHERE total_bottles_sold < 0) AS BIGINT) AS bottles_returned,
    CAST(sum(-revenue) FILTER (WHERE total_bottles_sold < 0) AS DECIMAL(20,2)) AS revenue_returned,
    CAST(count(*) FILTER (WHERE total_bottles_sold < 0) AS DOUBLE) / count(*) AS share
FROM sales_fact GROUP BY store HAVING count(*) FILTER (WHERE total_bottles_sold < 0) > 0
