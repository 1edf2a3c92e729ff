WITH skus AS (
    SELECT try_cast(product_metadata AS JSON) ->> '$.category' AS category,
        try_cast(product_metadata AS JSON) ->> '$.sku' AS sku,
        count(*) AS orders, sum(order_amount)::DECIMAL(22, 2) AS revenue
    FROM source_orders
    WHERE order_status IN ('shipped', 'delivered')
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, sku))::INT AS position,
    sku, orders, revenue
FROM skus
WHERE sku IS NOT NULL
QUALIFY position <= 10
