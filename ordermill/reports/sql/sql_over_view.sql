SELECT customer_name, order_status, count(*) AS orders,
    sum(order_amount)::DECIMAL(22, 2) AS open_amount, min(order_date) AS oldest_order
FROM source_orders
WHERE order_status IN ('pending', 'processing')
    AND order_date BETWEEN DATE '2025-09-16' AND DATE '2026-03-15'
GROUP BY ALL
