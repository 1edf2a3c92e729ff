WITH verdict AS (
    SELECT len([failed FOR failed IN [
        count(*) < 1000,
        count(order_id) < count(*), count(order_uuid) < count(*),
        count(customer_name) < count(*), count(shipping_address) < count(*),
        count(order_amount) < count(*), count(is_repeat_customer) < count(*),
        count(order_date) < count(*), count(created_at) < count(*),
        count(delivery_window) < count(*), count(order_status) < count(*),
        min(order_amount) < 0,
        bool_or(order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')),
        bool_or(customer_rating NOT BETWEEN 1 AND 5)
    ] IF failed])::INT AS failures
    FROM staged_orders
)
SELECT nullif(order_status, '') AS order_status, count(*) AS written_count,
    sum(order_amount)::DECIMAL(28, 2) AS written_revenue,
    (SELECT failures FROM verdict) AS failed_checks, (SELECT failures = 0 FROM verdict) AS quality_ok
FROM staged_orders
GROUP BY 1
