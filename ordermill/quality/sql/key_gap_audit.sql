SELECT previous + 1 AS gap_start, order_id - 1 AS gap_end, order_id - previous - 1 AS missing_keys
FROM (SELECT order_id, lag(order_id) OVER (ORDER BY order_id) AS previous FROM source_orders)
WHERE previous + 1 < order_id
