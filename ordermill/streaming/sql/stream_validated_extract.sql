SELECT DISTINCT stage_id,
    CASE WHEN order_id IS NULL OR order_uuid IS NULL OR customer_name IS NULL
        OR shipping_address IS NULL OR order_amount IS NULL OR is_repeat_customer IS NULL
        OR order_date IS NULL OR created_at IS NULL OR delivery_window IS NULL
        OR order_status IS NULL
        OR order_amount NOT BETWEEN 0 AND 9999999999.99 OR length(customer_name) > 100
        OR coalesce(customer_rating, 1) NOT BETWEEN 1 AND 5
        OR order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    THEN 'quarantine' ELSE 'accepted' END AS destination,
    order_id, order_status, order_amount
FROM staged_orders
