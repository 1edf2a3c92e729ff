-- Means are worked out in whole numbers, so that halves go up exactly.
SELECT if(is_repeat_customer, 'Repeat', 'New') AS customer_type, count(*) AS orders,
    ((((sum(order_amount * 100)::HUGEINT * 20000 + count(*)) // (2 * count(*)) + 5000) // 10000)
        ::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_spend,
    ((200 * sum(customer_rating) + count(customer_rating)) // nullif(2 * count(customer_rating), 0))
        ::DOUBLE / 100 AS avg_rating,
    count(promo_codes) AS used_promo
FROM source_orders
GROUP BY is_repeat_customer
