SELECT order_id, order_date, order_status, order_amount
FROM (SELECT *, try_cast(product_metadata AS JSON) AS document FROM source_orders)
WHERE json_extract(document, '$.is_fragile')::VARCHAR = 'true'
    AND list_contains([tag::VARCHAR FOR tag IN json_extract(document, '$.tags[*]')], '"gift"')
