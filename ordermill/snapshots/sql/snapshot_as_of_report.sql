SELECT run, order_status, count(*) AS order_count, sum(order_amount)::DECIMAL(22, 2) AS total_revenue,
    min(order_amount) AS min_order, max(order_amount) AS max_order
FROM order_snapshots
WHERE run = (SELECT max(run) FROM extract_runs WHERE finished_at <= TIMESTAMPTZ '2025-12-01 04:00:00+00')
GROUP BY ALL
