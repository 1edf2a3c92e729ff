WITH figures(report, label, orders, amount) AS (
    SELECT 1, 'total', count(*), NULL FROM source_orders
    UNION ALL
    SELECT 2, order_status, count(*), sum(order_amount) FROM source_orders GROUP BY 2
    UNION ALL (
        SELECT 3, strftime(order_date, '%Y-%m'), count(*), sum(order_amount)
        FROM source_orders
        WHERE order_status = 'delivered' AND customer_rating IS NOT NULL
        GROUP BY 2 ORDER BY 2 DESC LIMIT 12
    )
    UNION ALL
    SELECT 4, try_cast(product_metadata AS JSON) ->> '$.category', count(*), sum(order_amount)
    FROM source_orders
    WHERE product_metadata IS NOT NULL
    GROUP BY 2
    UNION ALL
    SELECT 5, if(is_repeat_customer, 'Repeat', 'New'), count(*),
        (((sum(order_amount * 100)::HUGEINT * 20000 + count(*)) // (2 * count(*)) + 5000) // 10000)
            ::BIGINT * 0.01
    FROM source_orders
    GROUP BY 2
    UNION ALL (
        SELECT 6, order_date::VARCHAR, NULL, sum(sum(order_amount)) OVER (ORDER BY order_date)
        FROM source_orders
        WHERE order_status IN ('shipped', 'delivered')
        GROUP BY order_date ORDER BY order_date DESC LIMIT 20
    )
)
SELECT * REPLACE (amount::DECIMAL(22, 2) AS amount) FROM figures
