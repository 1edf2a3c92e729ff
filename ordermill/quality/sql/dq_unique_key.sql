WITH checked AS (
    SELECT 'source_orders' AS table_name, true AS is_row, * FROM source_orders
    UNION ALL BY NAME
    SELECT 'staged_orders' AS table_name, true AS is_row, * FROM staged_orders
    UNION ALL BY NAME
    SELECT unnest(['source_orders', 'staged_orders']) AS table_name
), keys AS (
    SELECT table_name, order_id, count(order_id) AS copies FROM checked GROUP BY ALL
)
SELECT table_name, 'unique_key' AS rule, 'order_id' AS column_name,
    (sum(copies) - count(order_id))::BIGINT AS observed,
    count(*) FILTER (copies > 1) AS repeated_keys, observed = 0 AS passed
FROM keys
GROUP BY table_name
