SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
    sum(order_amount)::DECIMAL(22, 2) AS revenue,
    ((200 * sum(customer_rating) + count(customer_rating)) // nullif(2 * count(customer_rating), 0))
        ::DOUBLE / 100 AS avg_rating
FROM source_orders
WHERE order_status = 'delivered' AND customer_rating IS NOT NULL
GROUP BY month
ORDER BY month DESC
LIMIT 12
