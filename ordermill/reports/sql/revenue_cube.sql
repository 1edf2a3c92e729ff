WITH described AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month,
        try_cast(product_metadata AS JSON) ->> '$.category' AS category
    FROM source_orders
)
SELECT grouping(month, order_status, category)::INT AS level, month, order_status, category,
    count(*) AS orders, sum(order_amount)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT customer_name) AS customers
FROM described
GROUP BY CUBE (month, order_status, category)
HAVING count(*) > 0
