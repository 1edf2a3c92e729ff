WITH versions AS (
    SELECT *, NULL::BIGINT AS change_id, 'insert' AS op FROM source_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at) FROM order_changes
    WHERE changed_at < TIMESTAMPTZ '2026-04-15 00:00:00+00'
), current_orders AS (
    SELECT * EXCLUDE (op, change_id), change_id AS last_change_id
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op <> 'delete'
)
SELECT * FROM current_orders
