SELECT line_id, missing FROM (
    SELECT line_id, CAST(
        (invoice_line_no IS NULL OR invoice_line_no IN ({tokens}))::INT + (date IS NULL OR date IN ({tokens}))::INT
      + (store IS NULL OR store IN ({tokens}))::INT + (name IS NULL OR name IN ({tokens}))::INT
      + (address IS NULL OR address IN ({tokens}))::INT + (city IS NULL OR city IN ({tokens}))::INT
      + (zipcode IS NULL OR zipcode IN ({tokens}))::INT + (store_location IS NULL OR store_location IN ({tokens}))::INT
      + (county_number IS NULL OR county_number IN ({tokens}))::INT + (county IS NULL OR county IN ({tokens}))::INT
      + (category IS NULL OR category IN ({tokens}))::INT + (category_name IS NULL OR category_name IN ({tokens}))::INT
      + (vendor_no IS NULL OR vendor_no IN ({tokens}))::INT + (vendor_name IS NULL OR vendor_name IN ({tokens}))::INT
      + (itemno IS NULL OR itemno IN ({tokens}))::INT + (im_desc IS NULL OR im_desc IN ({tokens}))::INT
      + (pack IS NULL OR pack IN ({tokens}))::INT + (bottle_volume_ml IS NULL OR bottle_volume_ml IN ({tokens}))::INT
      + (state_bottle_cost IS NULL OR state_bottle_cost IN ({tokens}))::INT
      + (state_bottle_retail IS NULL OR state_bottle_retail IN ({tokens}))::INT
      + (sale_bottles IS NULL OR sale_bottles IN ({tokens}))::INT + (sale_dollars IS NULL OR sale_dollars IN ({tokens}))::INT
      + (sale_liters IS NULL OR sale_liters IN ({tokens}))::INT + (sale_gallons IS NULL OR sale_gallons IN ({tokens}))::INT
      AS INTEGER) AS missing
    FROM staged_lines
) WHERE missing > 0
