-- Means are worked out in whole numbers, so that halves go up exactly.
SELECT is_repeat_customer::VARCHAR AS repeat_customer, count(*) AS cnt,
    ((((sum(order_amount * 100)::HUGEINT * 20000 + count(*)) // (2 * count(*)) + 5000) // 10000)
        ::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_spend
FROM source_orders
GROUP BY ALL
