WITH required AS (
    SELECT order_id, order_uuid, customer_name, shipping_address, order_amount,
        is_repeat_customer, order_date, created_at, delivery_window, order_status
    FROM staged_orders
), counted AS (
    SELECT count(*) - count(COLUMNS(*)) FROM required
)
SELECT 'not_null' AS rule, column_name, observed, observed = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE observed)
