WITH states AS (
    SELECT *, 'insert' AS op FROM source_orders
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_changes
)
SELECT order_id, change_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) AS valid_to,
    order_status, order_amount, customer_rating, shipping_address
FROM states
QUALIFY op <> 'delete'
