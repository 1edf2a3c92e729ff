WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT order_date FROM source_orders UNION ALL SELECT DATE '2026-03-15')
), days AS (
    SELECT order_date, count(order_id) AS orders FROM calendar LEFT JOIN source_orders USING (order_date) GROUP BY ALL
), compared AS (
    SELECT today.order_date, today.orders, if(count(*) = 5, median(earlier.orders)::BIGINT, NULL) AS usual_orders
    FROM days AS today LEFT JOIN days AS earlier ON today.order_date - earlier.order_date IN (7, 14, 21, 28, 35)
    GROUP BY today.order_date, today.orders
)
SELECT *, 2 * abs(orders - usual_orders) <= usual_orders
    OR (orders - usual_orders) * (orders - usual_orders) <= 9 * (usual_orders + 1) AS passed
FROM compared
