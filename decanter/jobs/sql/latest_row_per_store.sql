WITH {clean}
SELECT store, address, city, zipcode, county_number, county, line_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY store ORDER BY processed_timestamp DESC, file_name DESC, line_id DESC)
        AS rk
    FROM clean
)
WHERE rk = 1
