-- Means are worked out in whole numbers, so that halves go up exactly.
SELECT count(*) AS total_rows, count(DISTINCT customer_name) AS unique_customers,
    ((((sum(order_amount * 100)::HUGEINT * 20000 + count(*)) // nullif(2 * count(*), 0) + 5000) // 10000)
        ::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_order_amount,
    min(order_date) AS earliest_order, max(order_date) AS latest_order,
    count(*) - count(customer_rating) AS null_ratings,
    count(nullif(is_repeat_customer, false)) AS repeat_customers,
    count(*) - count(promo_codes) AS no_promo
FROM source_orders
