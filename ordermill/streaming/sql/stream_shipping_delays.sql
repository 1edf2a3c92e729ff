WITH milestones AS (
    SELECT order_id, min(changed_at) FILTER (op = 'insert') AS placed_at,
        min(changed_at) FILTER (
            op = 'delete' OR order_status IN ('shipped', 'delivered', 'cancelled', 'refunded')
        ) AS resolved_at
    FROM order_changes
    GROUP BY order_id
)
SELECT *, 'resolved_late' AS outcome FROM milestones WHERE resolved_at > placed_at + INTERVAL 72 HOURS
UNION ALL
SELECT *, 'open'
FROM milestones
WHERE resolved_at IS NULL AND (SELECT max(changed_at) FROM order_changes) > placed_at + INTERVAL 72 HOURS
