SELECT order_uuid, count(*) AS orders, min(order_id) AS first_order_id, max(order_id) AS last_order_id,
    (sum(order_amount) FILTER (WHERE place > 1))::DECIMAL(22, 2) AS surplus_amount
FROM (SELECT *, row_number() OVER (PARTITION BY order_uuid ORDER BY order_id) AS place FROM source_orders)
GROUP BY order_uuid
HAVING count(*) > 1
