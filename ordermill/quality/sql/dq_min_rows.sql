SELECT 'min_rows' AS rule, '*' AS column_name,
    count(*) AS observed,
    observed >= 1000 AS passed
FROM staged_orders
