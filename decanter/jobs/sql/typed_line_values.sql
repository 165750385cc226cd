WITH num AS (
    SELECT line_id, date, store, state_bottle_cost,
        CASE WHEN regexp_full_match(store, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(store) AS DOUBLE) END AS store_num,
        CASE WHEN regexp_full_match(sale_bottles, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(sale_bottles) AS DOUBLE) END AS bottles_num,
        CASE WHEN regexp_full_match(sale_dollars, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(sale_dollars) AS DOUBLE) END AS dollars_num,
        CASE WHEN regexp_full_match(state_bottle_cost, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN try_cast(trim(state_bottle_cost) AS DOUBLE) END AS cost_num
    FROM staged_lines
)
SELECT line_id,
    coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%m/%d/%Y'))::DATE AS sale_date,
    coalesce(try_cast(trunc(store_num) AS BIGINT), -1) AS store_no,
    coalesce(try_cast(trunc(bottles_num) AS BIGINT), -1) AS bottles,
    try_cast(printf('%.2f', coalesce(dollars_num, -1.0)) AS DECIMAL(10,2)) AS dollars,
    try_cast(printf('%.2f', coalesce(cost_num, -1.0)) AS DECIMAL(10,2)) AS cost,
    coalesce(regexp_full_match(replace(store, '-', ''), '[0-9]+'), false) AS store_is_integer,
    coalesce(regexp_full_match(regexp_replace(regexp_replace(state_bottle_cost, '\.', ''), '-', ''), '[0-9]+'),
             false) AS cost_is_decimal
FROM num
