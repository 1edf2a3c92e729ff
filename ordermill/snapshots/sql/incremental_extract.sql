WITH base AS (
    SELECT * EXCLUDE (run)
    FROM order_snapshots
    WHERE run = (SELECT max(run) FROM extract_runs WHERE finished_at IS NOT NULL)
), taken AS (
    SELECT *
    FROM source_orders
    WHERE coalesce(created_at > (SELECT max(created_at) - INTERVAL 168 HOURS FROM base), true)
)
SELECT *, if(order_id IN (SELECT order_id FROM base), 'replaced', 'inserted') AS action FROM taken
UNION ALL
SELECT *, 'kept' FROM base ANTI JOIN taken USING (order_id)
