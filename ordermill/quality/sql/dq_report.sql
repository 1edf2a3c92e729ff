WITH checked AS (
    SELECT 'source_orders' AS table_name, true AS is_row, * FROM source_orders
    UNION ALL BY NAME
    SELECT 'staged_orders' AS table_name, true AS is_row, * FROM staged_orders
    UNION ALL BY NAME
    SELECT unnest(['source_orders', 'staged_orders']) AS table_name
), results AS (
    SELECT table_name, unnest([
        ('min_rows', '*', count(is_row)),
        ('not_null', 'order_id', count(is_row) - count(order_id)),
        ('not_null', 'order_uuid', count(is_row) - count(order_uuid)),
        ('not_null', 'customer_name', count(is_row) - count(customer_name)),
        ('not_null', 'shipping_address', count(is_row) - count(shipping_address)),
        ('not_null', 'order_amount', count(is_row) - count(order_amount)),
        ('not_null', 'is_repeat_customer', count(is_row) - count(is_repeat_customer)),
        ('not_null', 'order_date', count(is_row) - count(order_date)),
        ('not_null', 'created_at', count(is_row) - count(created_at)),
        ('not_null', 'delivery_window', count(is_row) - count(delivery_window)),
        ('not_null', 'order_status', count(is_row) - count(order_status)),
        ('non_negative', 'order_amount', count(*) FILTER (order_amount < 0)),
        ('allowed_values', 'order_status', count(DISTINCT order_status) FILTER (
            order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
        )),
        ('range', 'customer_rating', count(*) FILTER (customer_rating NOT BETWEEN 1 AND 5))
    ]::STRUCT(rule VARCHAR, column_name VARCHAR, observed BIGINT)[], recursive := true)
    FROM checked
    GROUP BY table_name
)
SELECT *, if(rule = 'min_rows', observed >= 1000, observed = 0) AS passed,
    bool_and(passed) OVER (PARTITION BY table_name) AS verdict
FROM results
