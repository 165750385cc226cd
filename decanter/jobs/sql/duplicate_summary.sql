WITH copies AS (
    SELECT count(*) AS n FROM staged_lines
    GROUP BY invoice_line_no, date, store, name, address, city, zipcode, store_location, county_number, county,
        category, category_name, vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml,
        state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters, sale_gallons
    HAVING count(*) > 1
), keys AS (
    SELECT count(*) AS n FROM staged_lines GROUP BY invoice_line_no, store HAVING count(*) > 1
)
SELECT CAST(coalesce((SELECT sum(n) FROM copies), 0) AS BIGINT) AS copy_rows,
       CAST((SELECT count(*) FROM copies) AS BIGINT) AS copied_values,
       CAST(coalesce((SELECT sum(n) FROM keys), 0) AS BIGINT) AS key_rows,
       CAST((SELECT count(*) FROM keys) AS BIGINT) AS repeated_keys
