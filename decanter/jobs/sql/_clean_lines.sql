tok AS (
    SELECT line_id, file_name, processed_timestamp,
        CASE WHEN invoice_line_no IN ({tokens}) THEN NULL ELSE invoice_line_no END AS invoice_line_no,
        CASE WHEN date IN ({tokens}) THEN NULL ELSE date END AS date,
        CASE WHEN store IN ({tokens}) THEN NULL ELSE store END AS store,
        CASE WHEN name IN ({tokens}) THEN NULL ELSE name END AS name,
        CASE WHEN address IN ({tokens}) THEN NULL ELSE address END AS address,
        CASE WHEN city IN ({tokens}) THEN NULL ELSE city END AS city,
        CASE WHEN zipcode IN ({tokens}) THEN NULL ELSE zipcode END AS zipcode,
        CASE WHEN county_number IN ({tokens}) THEN NULL ELSE county_number END AS county_number,
        CASE WHEN county IN ({tokens}) THEN NULL ELSE county END AS county,
        CASE WHEN category IN ({tokens}) THEN NULL ELSE category END AS category,
        CASE WHEN category_name IN ({tokens}) THEN NULL ELSE category_name END AS category_name,
        CASE WHEN vendor_no IN ({tokens}) THEN NULL ELSE vendor_no END AS vendor_no,
        CASE WHEN vendor_name IN ({tokens}) THEN NULL ELSE vendor_name END AS vendor_name,
        CASE WHEN itemno IN ({tokens}) THEN NULL ELSE itemno END AS itemno,
        CASE WHEN im_desc IN ({tokens}) THEN NULL ELSE im_desc END AS im_desc,
        CASE WHEN pack IN ({tokens}) THEN NULL ELSE pack END AS pack,
        CASE WHEN bottle_volume_ml IN ({tokens}) THEN NULL ELSE bottle_volume_ml END AS bottle_volume_ml,
        CASE WHEN state_bottle_cost IN ({tokens}) THEN NULL ELSE state_bottle_cost END AS state_bottle_cost,
        CASE WHEN state_bottle_retail IN ({tokens}) THEN NULL ELSE state_bottle_retail END AS state_bottle_retail,
        CASE WHEN sale_bottles IN ({tokens}) THEN NULL ELSE sale_bottles END AS sale_bottles,
        CASE WHEN sale_dollars IN ({tokens}) THEN NULL ELSE sale_dollars END AS sale_dollars,
        CASE WHEN sale_liters IN ({tokens}) THEN NULL ELSE sale_liters END AS sale_liters,
        CASE WHEN sale_gallons IN ({tokens}) THEN NULL ELSE sale_gallons END AS sale_gallons
    FROM staged_lines
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY invoice_line_no, store
                           ORDER BY processed_timestamp, file_name, line_id) AS occ,
        count(*) OVER (PARTITION BY invoice_line_no, store) AS n
    FROM tok
),
kept AS (
    SELECT * FROM ranked WHERE n = 1 OR occ > 1
),
filled AS (
    SELECT line_id, invoice_line_no, date, store, name,
        coalesce(address, 'Unknown') AS address, coalesce(city, 'Unknown') AS city,
        coalesce(zipcode, 'Unknown') AS zipcode, coalesce(county_number, 'Unknown') AS county_number,
        coalesce(county, 'Unknown') AS county, coalesce(category, 'Unknown') AS category,
        coalesce(category_name, 'Unknown') AS category_name,
        vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml,
        state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters, sale_gallons,
        file_name, processed_timestamp
    FROM kept
    WHERE invoice_line_no IS NOT NULL AND date IS NOT NULL AND store IS NOT NULL AND name IS NOT NULL
      AND vendor_no IS NOT NULL AND vendor_name IS NOT NULL AND itemno IS NOT NULL AND im_desc IS NOT NULL
      AND pack IS NOT NULL AND bottle_volume_ml IS NOT NULL AND state_bottle_cost IS NOT NULL
      AND state_bottle_retail IS NOT NULL AND sale_bottles IS NOT NULL AND sale_dollars IS NOT NULL
      AND sale_liters IS NOT NULL AND sale_gallons IS NOT NULL
),
clean AS (
    SELECT line_id, invoice_line_no,
        coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%m/%d/%Y'))::DATE AS date,
        store, name, address, city, zipcode, county_number, county, category, category_name,
        vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml,
        CASE WHEN regexp_full_match(state_bottle_cost, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(state_bottle_cost) AS DOUBLE) END AS state_bottle_cost,
        CASE WHEN regexp_full_match(state_bottle_retail, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(state_bottle_retail) AS DOUBLE) END AS state_bottle_retail,
        CASE WHEN regexp_full_match(sale_bottles, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(sale_bottles) AS DOUBLE) END AS sale_bottles,
        CASE WHEN regexp_full_match(sale_dollars, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(sale_dollars) AS DOUBLE) END AS sale_dollars,
        CASE WHEN regexp_full_match(sale_liters, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(sale_liters) AS DOUBLE) END AS sale_liters,
        CASE WHEN regexp_full_match(sale_gallons, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(sale_gallons) AS DOUBLE) END AS sale_gallons,
        file_name, processed_timestamp
    FROM filled
),
measured AS (
    SELECT *,
        sale_dollars AS revenue,
        state_bottle_cost * sale_bottles AS cost,
        (state_bottle_retail - state_bottle_cost) * sale_bottles AS profit,
        sale_bottles AS total_bottles_sold,
        sale_liters AS total_volume_sold_in_liters,
        CASE WHEN sale_dollars > 0
             THEN round_even(((state_bottle_retail - state_bottle_cost) * sale_bottles) / sale_dollars * 100 * 100, 0) / 100
             ELSE 0.0 END AS profit_margin,
        CASE WHEN sale_bottles > 0 THEN round_even(sale_dollars / sale_bottles * 100, 0) / 100 ELSE 0.0 END
            AS average_bottle_price,
        CASE WHEN sale_bottles > 0 THEN round_even(sale_liters / sale_bottles * 100, 0) / 100 ELSE 0.0 END
            AS volume_per_bottle_sold
    FROM clean
)
