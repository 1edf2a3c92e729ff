SELECT date_trunc('hour', changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS orders,
    coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS revenue,
    count(*) FILTER (is_repeat_customer) AS repeat_orders
FROM (SELECT DISTINCT ON (change_id) * FROM order_changes WHERE op = 'insert')
GROUP BY ALL
