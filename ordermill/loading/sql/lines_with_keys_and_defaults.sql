WITH keyed AS (
    SELECT *,
        (SELECT coalesce(max(order_id), 0) FROM source_orders) + row_number() OVER (ORDER BY line_id) AS order_id
    FROM order_inserts
)
SELECT line_id, order_id,
    if(list_contains(omitted, 'customer_name'), NULL, customer_name) AS customer_name,
    if(list_contains(omitted, 'shipping_address'), NULL, shipping_address) AS shipping_address,
    if(list_contains(omitted, 'order_amount'), NULL, order_amount) AS order_amount,
    if(list_contains(omitted, 'customer_rating'), NULL, customer_rating) AS customer_rating,
    if(list_contains(omitted, 'is_repeat_customer'), false, is_repeat_customer) AS is_repeat_customer,
    if(list_contains(omitted, 'order_date'), NULL, order_date) AS order_date,
    if(list_contains(omitted, 'created_at'), submitted_at, created_at) AS created_at,
    if(list_contains(omitted, 'delivery_window'), '3 days', delivery_window) AS delivery_window,
    if(list_contains(omitted, 'product_metadata'), NULL, product_metadata) AS product_metadata,
    if(list_contains(omitted, 'promo_codes'), NULL, promo_codes) AS promo_codes,
    if(list_contains(omitted, 'order_status'), NULL, order_status) AS order_status,
    if(list_contains(omitted, 'delivery_lat'), NULL, delivery_lat) AS delivery_lat,
    if(list_contains(omitted, 'delivery_lon'), NULL, delivery_lon) AS delivery_lon
FROM keyed
