SELECT order_date, sum(order_amount)::DECIMAL(22, 2) AS daily_revenue
FROM source_orders
WHERE order_status IN ('shipped', 'delivered')
GROUP BY ALL
