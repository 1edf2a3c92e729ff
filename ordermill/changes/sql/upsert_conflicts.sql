WITH landed AS (
    SELECT * FROM staged_orders
    WHERE order_id IS NOT NULL AND order_uuid IS NOT NULL AND shipping_address IS NOT NULL
        AND is_repeat_customer IS NOT NULL AND order_date IS NOT NULL AND created_at IS NOT NULL
        AND delivery_window IS NOT NULL AND length(customer_name) <= 100
        AND order_amount BETWEEN 0 AND 9999999999.99 AND coalesce(customer_rating, 1) BETWEEN 1 AND 5
        AND order_status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage_id DESC) = 1
), changed AS (
    SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id, stage_id, change_id,
    CASE
        WHEN op = 'delete' THEN 'deleted_at_source'
        WHEN landed.order_uuid <> changed.order_uuid THEN 'other_order'
        WHEN changed.changed_at > landed.received_at THEN 'source_is_newer'
    END AS conflict
FROM landed JOIN changed USING (order_id)
WHERE conflict IS NOT NULL
