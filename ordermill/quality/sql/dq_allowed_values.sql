SELECT 'allowed_values' AS rule, 'order_status' AS column_name,
    count(DISTINCT order_status) FILTER (
        order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    ) AS observed,
    observed = 0 AS passed
FROM staged_orders
