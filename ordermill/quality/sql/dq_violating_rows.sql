WITH required AS (
    SELECT stage_id, order_id AS row_key, order_id, order_uuid, customer_name, shipping_address, order_amount,
        is_repeat_customer, order_date, created_at, delivery_window, order_status
    FROM staged_orders
), missing AS (
    SELECT stage_id, row_key, COLUMNS(* EXCLUDE (stage_id, row_key)) IS NULL FROM required
)
SELECT stage_id, row_key AS order_id, 'not_null' AS rule, column_name
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (stage_id, row_key)) INTO NAME column_name VALUE is_missing)
WHERE is_missing
UNION
SELECT stage_id, order_id, 'non_negative', 'order_amount' FROM staged_orders
WHERE order_amount < 0
UNION
SELECT stage_id, order_id, 'range', 'customer_rating' FROM staged_orders
WHERE customer_rating NOT BETWEEN 1 AND 5
UNION
SELECT stage_id, order_id, 'allowed_values', 'order_status' FROM staged_orders
WHERE order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
