WITH versions AS (
    SELECT *, NULL::BIGINT AS change_id, 'insert' AS op FROM source_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at) FROM order_changes
), current_orders AS (
    SELECT * EXCLUDE (op, change_id), change_id AS last_change_id
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op <> 'delete'
), sides AS (
    SELECT false AS is_after, order_date, order_status, order_amount FROM source_orders
    UNION ALL
    SELECT true, order_date, order_status, order_amount FROM current_orders
), days AS (
    SELECT order_date, sum(if(is_after, 0, order_amount))::DECIMAL(22, 2) AS revenue_before,
        sum(if(is_after, order_amount, 0))::DECIMAL(22, 2) AS daily_revenue
    FROM sides
    WHERE order_status IN ('shipped', 'delivered') AND order_date IS NOT NULL AND order_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(daily_revenue) OVER (ORDER BY order_date))::DECIMAL(22, 2) AS running_total FROM days
