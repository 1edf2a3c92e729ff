WITH states AS (
    SELECT order_id, change_id, op, op <> 'delete' AS present,
        if(op <> 'delete', order_status, NULL) AS status,
        if(op <> 'delete', coalesce(order_amount, 0), 0) AS amount,
        struct_pack(order_uuid, customer_name, shipping_address, order_amount, customer_rating, is_repeat_customer,
            order_date, created_at, delivery_window, product_metadata, promo_codes, order_status,
            delivery_lat, delivery_lon) AS content
    FROM (SELECT *, 'insert' AS op FROM source_orders UNION ALL BY NAME SELECT DISTINCT * FROM order_changes)
), paired AS (
    SELECT *, lag(present) OVER line AS was_present, lag(status) OVER line AS from_status,
        amount - coalesce(lag(amount) OVER line, 0) AS net, lag(content) OVER line AS old_content
    FROM states
    WINDOW line AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
)
SELECT
    CASE
        WHEN NOT present AND was_present THEN 'deleted'
        WHEN NOT present THEN 'delete_of_absent'
        WHEN was_present IS NULL THEN if(op = 'insert', 'placed', 'update_of_unknown')
        WHEN NOT was_present THEN 'returned'
        WHEN content IS NOT DISTINCT FROM old_content THEN 'no_effect'
        ELSE if(op = 'insert', 'insert_of_existing', 'updated')
    END AS effect,
    from_status, status AS to_status, count(*) AS changes, sum(net)::DECIMAL(22, 2) AS amount_change
FROM paired
WHERE change_id IS NOT NULL
GROUP BY ALL
