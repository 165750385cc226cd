WITH {clean},
fresh AS (
    SELECT DISTINCT date FROM clean
    WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM date_dim WHERE date IS NOT NULL)
)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS BIGINT) AS date_key, date,
       CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month, CAST(day(date) AS BIGINT) AS day,
       CAST(quarter(date) AS BIGINT) AS quarter, dayname(date) AS weekday
FROM fresh
