WITH placings AS (
    SELECT order_id, changed_at AS placed_at
    FROM order_changes ANTI JOIN source_orders USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1 AND op = 'insert'
), milestones AS (
    SELECT placed_at,
        min(changed_at) FILTER (order_status IN ('shipped', 'delivered')) AS shipped_at,
        min(changed_at) FILTER (order_status = 'delivered') AS delivered_at,
        bool_or(order_status IN ('cancelled', 'refunded')) AS was_lost
    FROM order_changes JOIN placings USING (order_id)
    WHERE changed_at >= placed_at
    GROUP BY order_id, placed_at
)
SELECT (placed_at AT TIME ZONE 'UTC')::DATE AS placed_date, count(*) AS orders, count(shipped_at) AS shipped,
    count(delivered_at) AS delivered, count(*) FILTER (was_lost) AS lost,
    avg(epoch_us(shipped_at) - epoch_us(placed_at)) / 3600e6 AS avg_hours_to_ship,
    avg(epoch_us(delivered_at) - epoch_us(placed_at)) / 3600e6 AS avg_hours_to_deliver
FROM milestones
GROUP BY ALL
