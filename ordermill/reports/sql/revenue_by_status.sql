-- Means are worked out in whole numbers, so that halves go up exactly.
SELECT order_status, count(*) AS order_count, sum(order_amount)::DECIMAL(22, 2) AS total_revenue,
    ((((sum(order_amount * 100)::HUGEINT * 20000 + count(*)) // (2 * count(*)) + 5000) // 10000)
        ::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_order_value,
    min(order_amount) AS min_order, max(order_amount) AS max_order
FROM source_orders
GROUP BY ALL
