WITH documents AS (
    SELECT order_date, try_cast(product_metadata AS JSON) AS document
    FROM source_orders
    WHERE product_metadata IS NOT NULL
), entries AS (
    SELECT order_date, unnest(json_keys(document)) AS member, unnest(json_type(document, '$.*')) AS kind
    FROM documents
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT order_date, NULL, coalesce(json_type(document), 'INVALID')
    FROM documents
    WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
)
SELECT member,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS orders, min(order_date) AS first_date, max(order_date) AS last_date
FROM entries
GROUP BY ALL
