SELECT order_id, document ->> '$.category' AS category, document ->> '$.sku' AS sku,
    try_cast(regexp_extract(document ->> '$.quantity', '^\s*(([+-]?[0-9]+)(\.[0-9]*)?)\s*$', 2) AS INT)
        AS quantity,
    try_cast(regexp_extract(document ->> '$.weight_kg', '^\s*(([+-]?[0-9]+)(\.[0-9]*)?)\s*$', 1) AS DOUBLE)
        AS weight_kg,
    CASE document ->> '$.is_fragile' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_fragile
FROM (SELECT order_id, try_cast(product_metadata AS JSON) AS document FROM source_orders)
