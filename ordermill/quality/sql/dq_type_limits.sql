WITH counted AS (
    SELECT count(*) FILTER (length(customer_name) > 100) AS customer_name,
        count(*) FILTER (length(order_status) > 20) AS order_status,
        count(*) FILTER (abs(order_amount) > 9999999999.99) AS order_amount
    FROM staged_orders
)
SELECT 'type_limit' AS rule, column_name, observed, observed = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE observed)
