WITH filled AS (
    SELECT batch_id,
        if(list_contains(omitted, 'customer_name'), NULL, customer_name) AS customer_name,
        if(list_contains(omitted, 'shipping_address'), NULL, shipping_address) AS shipping_address,
        if(list_contains(omitted, 'order_amount'), NULL, round(order_amount, 2)) AS order_amount,
        if(list_contains(omitted, 'customer_rating'), NULL, customer_rating) AS customer_rating,
        if(list_contains(omitted, 'is_repeat_customer'), false, is_repeat_customer) AS is_repeat_customer,
        if(list_contains(omitted, 'order_date'), NULL, order_date) AS order_date,
        if(list_contains(omitted, 'created_at'), submitted_at, created_at) AS created_at,
        if(list_contains(omitted, 'delivery_window'), '3 days', delivery_window) AS delivery_window,
        if(list_contains(omitted, 'order_status'), NULL, order_status) AS order_status
    FROM order_inserts
), judged AS (
    SELECT *,
        customer_name IS NULL OR shipping_address IS NULL OR order_amount IS NULL
        OR is_repeat_customer IS NULL OR order_date IS NULL OR created_at IS NULL
        OR delivery_window IS NULL OR order_status IS NULL
        OR order_amount NOT BETWEEN 0 AND 9999999999.99 OR length(customer_name) > 100
        OR coalesce(customer_rating, 1) NOT BETWEEN 1 AND 5
        OR order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
            AS bad
    FROM filled
)
SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (bad) AS bad_rows, bad_rows = 0 AS accepted,
    if(accepted, offered_rows, 0) AS loaded_rows,
    if(accepted, sum(order_amount), 0)::DECIMAL(22, 2) AS loaded_amount
FROM judged
GROUP BY batch_id
