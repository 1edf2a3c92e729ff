WITH runs AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS previous_run
    FROM extract_runs
    WHERE finished_at IS NOT NULL
), later AS (
    SELECT * FROM order_snapshots JOIN runs USING (run) WHERE previous_run IS NOT NULL
), earlier AS (
    SELECT runs.run, order_id, order_status, order_amount
    FROM order_snapshots JOIN runs ON order_snapshots.run = previous_run
)
SELECT run, earlier.order_status AS from_status, later.order_status AS to_status, count(*) AS orders,
    sum(coalesce(later.order_amount, earlier.order_amount))::DECIMAL(22, 2) AS amount
FROM earlier FULL JOIN later USING (run, order_id)
GROUP BY ALL
