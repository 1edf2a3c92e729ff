WITH ranked AS (
    SELECT order_id, try_cast(product_metadata AS JSON) ->> '$.category' AS category, order_amount,
        row_number() OVER (PARTITION BY category ORDER BY order_amount) AS place,
        count(*) OVER (PARTITION BY category) AS size
    FROM source_orders
)
SELECT order_id, category, order_amount,
    max(if(place = (size + 3) // 4, order_amount, NULL)) OVER (PARTITION BY category) AS q1,
    max(if(place = (3 * size + 3) // 4, order_amount, NULL)) OVER (PARTITION BY category) AS q3
FROM ranked
QUALIFY order_amount - q3 > 3 * (q3 - q1) OR q1 - order_amount > 3 * (q3 - q1)
