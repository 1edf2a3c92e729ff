WITH winners AS (
    SELECT *
    FROM staged_orders
    WHERE NOT (
        order_id IS NULL OR order_uuid IS NULL OR customer_name IS NULL
        OR shipping_address IS NULL OR order_amount IS NULL OR is_repeat_customer IS NULL
        OR order_date IS NULL OR created_at IS NULL OR delivery_window IS NULL
        OR order_status IS NULL
        OR order_amount NOT BETWEEN 0 AND 9999999999.99 OR length(customer_name) > 100
        OR coalesce(customer_rating, 1) NOT BETWEEN 1 AND 5
        OR order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage_id DESC) = 1
)
SELECT * EXCLUDE (stage_id, received_at) REPLACE (order_amount::DECIMAL(12, 2) AS order_amount),
    if(order_id IN (SELECT order_id FROM source_orders), 'replaced', 'inserted') AS action, stage_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM source_orders ANTI JOIN winners USING (order_id)
