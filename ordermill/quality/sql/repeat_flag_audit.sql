WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY created_at, order_id) AS place
    FROM source_orders
)
SELECT strftime(order_date, '%Y-%m') AS month, is_repeat_customer AS stored_repeat,
    place > 1 AS derived_repeat, count(*) AS orders, sum(order_amount)::DECIMAL(22, 2) AS revenue
FROM placed
GROUP BY ALL
