WITH spaced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_name ORDER BY order_date) AS gap
    FROM source_orders
)
SELECT customer_name, count(*) AS orders,
    sum(if(order_status IN ('shipped', 'delivered'), order_amount, 0))::DECIMAL(22, 2) AS revenue,
    min(order_date) AS first_order, max(order_date) AS last_order,
    nullif(max(gap), 0)::INT AS longest_gap_days,
    last(shipping_address ORDER BY created_at, order_id) AS latest_address
FROM spaced
GROUP BY ALL
