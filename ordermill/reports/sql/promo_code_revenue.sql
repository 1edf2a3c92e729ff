WITH uses AS (
    SELECT DISTINCT order_id, customer_name, order_status, order_amount,
        translate(trim(unnest(promo_codes), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS promo_code
    FROM source_orders
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS codes FROM uses WHERE promo_code <> ''
)
SELECT promo_code, count(*) AS orders, count(DISTINCT customer_name) AS customers,
    count(*) FILTER (codes > 1) AS stacked_orders,
    sum(if(order_status IN ('shipped', 'delivered'), order_amount, 0))::DECIMAL(22, 2) AS revenue
FROM counted
GROUP BY ALL
