SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS row_count,
    sum(
        (order_id IS NULL)::INT + (order_uuid IS NULL)::INT + (customer_name IS NULL)::INT
        + (shipping_address IS NULL)::INT + (order_amount IS NULL)::INT + (is_repeat_customer IS NULL)::INT
        + (order_date IS NULL)::INT + (created_at IS NULL)::INT + (delivery_window IS NULL)::INT
        + (order_status IS NULL)::INT
    )::BIGINT AS null_values,
    count(*) FILTER (order_amount < 0) AS negative_amounts,
    count(DISTINCT order_status) FILTER (
        order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    ) AS invalid_statuses,
    count(*) FILTER (customer_rating NOT BETWEEN 1 AND 5) AS bad_ratings,
    null_values + negative_amounts + invalid_statuses + bad_ratings = 0 AS passed
FROM staged_orders
GROUP BY received_date
