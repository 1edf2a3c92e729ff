WITH paired AS (
    SELECT *, lag(order_id) OVER purchase AS previous_order_id,
        lag(order_uuid) OVER purchase AS previous_uuid,
        epoch_us(created_at) - lag(epoch_us(created_at)) OVER purchase AS micros_apart
    FROM source_orders
    WINDOW purchase AS (
        PARTITION BY customer_name, shipping_address, order_amount, product_metadata
        ORDER BY created_at, order_id
    )
)
SELECT order_id, previous_order_id, micros_apart // 1000000 AS seconds_apart,
    order_uuid = previous_uuid AS same_uuid, order_amount
FROM paired
WHERE micros_apart <= 600000000
