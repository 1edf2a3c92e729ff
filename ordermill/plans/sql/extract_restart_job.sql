WITH stopped AS (
    SELECT max(run) AS run FROM extract_runs WHERE finished_at IS NULL
), stored AS (
    SELECT *, false AS redone FROM order_snapshots WHERE run IS DISTINCT FROM (SELECT run FROM stopped)
    UNION ALL
    SELECT *, (SELECT run FROM stopped), true FROM source_orders
)
SELECT run, order_status, count(*) AS order_count, sum(order_amount)::DECIMAL(22, 2) AS revenue, redone
FROM stored
WHERE run IS NOT NULL
GROUP BY ALL
