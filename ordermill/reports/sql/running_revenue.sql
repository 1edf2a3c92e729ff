WITH days AS (
    SELECT order_date, sum(order_amount)::DECIMAL(22, 2) AS daily_revenue
    FROM source_orders
    WHERE order_status IN ('shipped', 'delivered')
    GROUP BY ALL
)
SELECT *,
    (SELECT sum(earlier.daily_revenue) FROM days earlier WHERE earlier.order_date <= days.order_date)
        ::DECIMAL(22, 2) AS running_total
FROM days
ORDER BY order_date DESC
LIMIT 20
