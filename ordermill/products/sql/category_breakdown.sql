WITH products AS (
    SELECT order_amount, try_cast(product_metadata AS JSON) AS document,
        document ->> '$.category' AS category,
        try_cast(regexp_extract(document ->> '$.quantity', '^\s*(([+-]?[0-9]+)(\.[0-9]*)?)\s*$', 2) AS INT)
            AS quantity
    FROM source_orders
    WHERE product_metadata IS NOT NULL
)
SELECT category, count(*) AS orders, sum(order_amount)::DECIMAL(22, 2) AS revenue,
    (sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(quantity)) // nullif(2 * count(quantity), 0)))
        ::DOUBLE / 100 AS avg_qty
FROM products
GROUP BY ALL
