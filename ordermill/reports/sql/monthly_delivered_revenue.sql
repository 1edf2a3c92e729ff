SELECT year(order_date)::INT AS yr, month(order_date)::INT AS mo,
    count(*) AS orders, sum(order_amount)::DECIMAL(22, 2) AS revenue
FROM source_orders
WHERE order_status = 'delivered'
GROUP BY ALL
