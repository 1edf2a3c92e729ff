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
), broken AS (
    SELECT batch_id, unnest([
        if(customer_name IS NULL, ['not_null', 'customer_name'], NULL),
        if(shipping_address IS NULL, ['not_null', 'shipping_address'], NULL),
        if(order_amount IS NULL, ['not_null', 'order_amount'], NULL),
        if(is_repeat_customer IS NULL, ['not_null', 'is_repeat_customer'], NULL),
        if(order_date IS NULL, ['not_null', 'order_date'], NULL),
        if(created_at IS NULL, ['not_null', 'created_at'], NULL),
        if(delivery_window IS NULL, ['not_null', 'delivery_window'], NULL),
        if(order_status IS NULL, ['not_null', 'order_status'], NULL),
        if(order_amount < 0, ['non_negative', 'order_amount'], NULL),
        if(customer_rating NOT BETWEEN 1 AND 5, ['range', 'customer_rating'], NULL),
        if(order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded'),
            ['allowed_values', 'order_status'], NULL),
        if(length(customer_name) > 100, ['type_limit', 'customer_name'], NULL),
        if(length(order_status) > 20, ['type_limit', 'order_status'], NULL),
        if(abs(order_amount) > 9999999999.99, ['type_limit', 'order_amount'], NULL)
    ]) AS reason
    FROM filled
)
SELECT batch_id, reason[1] AS rule, reason[2] AS column_name, count(*) AS bad_rows
FROM broken
WHERE reason IS NOT NULL
GROUP BY ALL
