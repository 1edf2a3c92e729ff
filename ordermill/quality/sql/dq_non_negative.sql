SELECT 'non_negative' AS rule, 'order_amount' AS column_name,
    count(*) FILTER (order_amount < 0) AS observed,
    observed = 0 AS passed
FROM staged_orders
