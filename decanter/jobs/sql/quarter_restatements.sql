WITH dates AS (
    SELECT date_key, any_value(date_trunc('quarter', date)) AS starts FROM date_dim WHERE date_key IS NOT NULL GROUP BY date_key
), lines AS (
    SELECT f.invoice_line_no, f.store, f.sales_key, f.processed_timestamp AS loaded, coalesce(f.profit, 0) AS profit, d.starts
    FROM sales_fact f LEFT JOIN dates d USING (date_key)
), moments AS (
    SELECT DISTINCT starts, starts + INTERVAL 4 MONTH AS published_on FROM dates
    WHERE starts + INTERVAL 4 MONTH <= (SELECT max(processed_timestamp) FROM sales_fact)
), published AS (
    SELECT m.starts AS moment, l.* FROM moments m JOIN lines l ON l.loaded IS NULL OR l.loaded < m.published_on
    QUALIFY row_number() OVER (PARTITION BY m.starts, invoice_line_no, store ORDER BY loaded DESC NULLS LAST, sales_key DESC) = 1
), firsts AS (
    SELECT invoice_line_no, store, min(coalesce(loaded, TIMESTAMP '0001-01-01')) AS first_loaded FROM lines GROUP BY ALL
), latest AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY invoice_line_no, store ORDER BY loaded DESC NULLS LAST, sales_key DESC) = 1
), parts AS (
    SELECT starts, profit AS published, 0 AS late, 0 AS now FROM published WHERE starts = moment
    UNION ALL
    SELECT m.starts, 0, CASE WHEN f.first_loaded >= m.published_on THEN l.profit ELSE 0 END, l.profit
    FROM latest l JOIN moments m USING (starts)
    JOIN firsts f ON f.invoice_line_no IS NOT DISTINCT FROM l.invoice_line_no AND f.store IS NOT DISTINCT FROM l.store
)
SELECT year(starts)::BIGINT AS year, quarter(starts)::BIGINT AS quarter, (starts + INTERVAL 4 MONTH)::DATE AS published_on,
    sum(published)::DECIMAL(20,2) AS profit_published, sum(late)::DECIMAL(20,2) AS profit_late,
    (sum(now) - sum(published) - sum(late))::DECIMAL(20,2) AS profit_corrected, sum(now)::DECIMAL(20,2) AS profit_now
FROM parts GROUP BY starts
