SELECT 'range' AS rule, 'customer_rating' AS column_name,
    count(*) FILTER (customer_rating NOT BETWEEN 1 AND 5) AS observed,
    observed = 0 AS passed
FROM staged_orders
