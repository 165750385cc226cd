WITH cols AS (
    SELECT * FROM (VALUES
        ('line_id', 'bigint'), ('invoice_line_no', 'string'), ('date', 'string'), ('store', 'string'),
        ('name', 'string'), ('address', 'string'), ('city', 'string'), ('zipcode', 'string'),
        ('store_location', 'string'), ('county_number', 'string'), ('county', 'string'), ('category', 'string'),
        ('category_name', 'string'), ('vendor_no', 'string'), ('vendor_name', 'string'), ('itemno', 'string'),
        ('im_desc', 'string'), ('pack', 'string'), ('bottle_volume_ml', 'string'), ('state_bottle_cost', 'string'),
        ('state_bottle_retail', 'string'), ('sale_bottles', 'string'), ('sale_dollars', 'string'),
        ('sale_liters', 'string'), ('sale_gallons', 'string'), ('file_name', 'string'),
        ('processed_timestamp', 'timestamp_ntz')) AS t(column_name, data_type)
),
cells AS (
    SELECT c.column_name, c.data_type,
        CASE c.column_name
            WHEN 'line_id' THEN s.line_id IS NULL
            WHEN 'processed_timestamp' THEN s.processed_timestamp IS NULL
            ELSE (CASE c.column_name
                WHEN 'invoice_line_no' THEN s.invoice_line_no WHEN 'date' THEN s.date WHEN 'store' THEN s.store
                WHEN 'name' THEN s.name WHEN 'address' THEN s.address WHEN 'city' THEN s.city
                WHEN 'zipcode' THEN s.zipcode WHEN 'store_location' THEN s.store_location
                WHEN 'county_number' THEN s.county_number WHEN 'county' THEN s.county
                WHEN 'category' THEN s.category WHEN 'category_name' THEN s.category_name
                WHEN 'vendor_no' THEN s.vendor_no WHEN 'vendor_name' THEN s.vendor_name
                WHEN 'itemno' THEN s.itemno WHEN 'im_desc' THEN s.im_desc WHEN 'pack' THEN s.pack
                WHEN 'bottle_volume_ml' THEN s.bottle_volume_ml WHEN 'state_bottle_cost' THEN s.state_bottle_cost
                WHEN 'state_bottle_retail' THEN s.state_bottle_retail WHEN 'sale_bottles' THEN s.sale_bottles
                WHEN 'sale_dollars' THEN s.sale_dollars WHEN 'sale_liters' THEN s.sale_liters
                WHEN 'sale_gallons' THEN s.sale_gallons WHEN 'file_name' THEN s.file_name END) IS NULL
              OR (CASE c.column_name
                WHEN 'invoice_line_no' THEN s.invoice_line_no WHEN 'date' THEN s.date WHEN 'store' THEN s.store
                WHEN 'name' THEN s.name WHEN 'address' THEN s.address WHEN 'city' THEN s.city
                WHEN 'zipcode' THEN s.zipcode WHEN 'store_location' THEN s.store_location
                WHEN 'county_number' THEN s.county_number WHEN 'county' THEN s.county
                WHEN 'category' THEN s.category WHEN 'category_name' THEN s.category_name
                WHEN 'vendor_no' THEN s.vendor_no WHEN 'vendor_name' THEN s.vendor_name
                WHEN 'itemno' THEN s.itemno WHEN 'im_desc' THEN s.im_desc WHEN 'pack' THEN s.pack
                WHEN 'bottle_volume_ml' THEN s.bottle_volume_ml WHEN 'state_bottle_cost' THEN s.state_bottle_cost
                WHEN 'state_bottle_retail' THEN s.state_bottle_retail WHEN 'sale_bottles' THEN s.sale_bottles
                WHEN 'sale_dollars' THEN s.sale_dollars WHEN 'sale_liters' THEN s.sale_liters
                WHEN 'sale_gallons' THEN s.sale_gallons WHEN 'file_name' THEN s.file_name END) IN ({tokens})
        END AS missing
    FROM staged_lines s, cols c
)
SELECT column_name, data_type, CAST(count(*) - sum(missing::INT) AS BIGINT) AS present,
       CAST(sum(missing::INT) AS BIGINT) AS missing, sum(missing::INT) > 0 AS has_missing
FROM cells GROUP BY column_name, data_type
