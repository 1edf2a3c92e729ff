WITH stored AS (
    SELECT * FROM order_snapshots WHERE run <> '20260316T000000Z'
    UNION ALL
    SELECT *, '20260316T000000Z' FROM source_orders
)
SELECT run, order_status, count(*) AS order_count, sum(order_amount)::DECIMAL(22, 2) AS revenue
FROM stored
GROUP BY ALL
