SELECT unnest([
    ('order_id', count(*) - count(order_id), 0,
        count(DISTINCT order_id), NULL),
    ('order_uuid', count(*) - count(order_uuid), count(*) FILTER (len(order_uuid) = 0),
        count(DISTINCT order_uuid), max(len(order_uuid))),
    ('customer_name', count(*) - count(customer_name), count(*) FILTER (len(customer_name) = 0),
        count(DISTINCT customer_name), max(len(customer_name))),
    ('shipping_address', count(*) - count(shipping_address), count(*) FILTER (len(shipping_address) = 0),
        count(DISTINCT shipping_address), max(len(shipping_address))),
    ('order_amount', count(*) - count(order_amount), 0,
        count(DISTINCT order_amount), NULL),
    ('customer_rating', count(*) - count(customer_rating), 0,
        count(DISTINCT customer_rating), NULL),
    ('is_repeat_customer', count(*) - count(is_repeat_customer), 0,
        count(DISTINCT is_repeat_customer), NULL),
    ('order_date', count(*) - count(order_date), 0,
        count(DISTINCT order_date), NULL),
    ('created_at', count(*) - count(created_at), 0,
        count(DISTINCT created_at), NULL),
    ('delivery_window', count(*) - count(delivery_window), count(*) FILTER (len(delivery_window) = 0),
        count(DISTINCT delivery_window), max(len(delivery_window))),
    ('product_metadata', count(*) - count(product_metadata), count(*) FILTER (len(product_metadata) = 0),
        count(DISTINCT product_metadata), max(len(product_metadata))),
    ('promo_codes', count(*) - count(promo_codes), count(*) FILTER (len(promo_codes) = 0),
        count(DISTINCT promo_codes), max(len(promo_codes))),
    ('order_status', count(*) - count(order_status), count(*) FILTER (len(order_status) = 0),
        count(DISTINCT order_status), max(len(order_status))),
    ('delivery_lat', count(*) - count(delivery_lat), 0,
        count(DISTINCT delivery_lat), NULL),
    ('delivery_lon', count(*) - count(delivery_lon), 0,
        count(DISTINCT delivery_lon), NULL)
]::STRUCT(
    column_name VARCHAR, null_count BIGINT, empty_count BIGINT, distinct_count BIGINT, max_length INT
)[], recursive := true)
FROM source_orders
