WITH {clean}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       printf('%d-Q%d', year(date), quarter(date)) AS period,
       CAST(sum(CASE WHEN profit IS NULL THEN -1.00::DECIMAL(28,2)
                     ELSE try_cast(printf('%.2f', profit) AS DECIMAL(28,2)) END) AS DECIMAL(20,2)) AS total_profit,
       CAST(sum(coalesce(try_cast(trunc(total_bottles_sold) AS BIGINT), -1)) AS BIGINT) AS total_bottles
FROM measured
WHERE date IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2
