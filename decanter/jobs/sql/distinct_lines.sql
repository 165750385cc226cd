SELECT DISTINCT invoice_line_no, date, store, name, address, city, zipcode, store_location, county_number, county,
    category, category_name, vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml, state_bottle_cost,
    state_bottle_retail, sale_bottles, sale_dollars, sale_liters, sale_gallons
FROM staged_lines
