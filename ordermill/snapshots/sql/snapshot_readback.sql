SELECT run, finished_at IS NOT NULL AS finished, count(order_id) AS written_count,
    count(DISTINCT order_status) AS statuses, coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS revenue,
    min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM order_snapshots FULL JOIN extract_runs USING (run)
GROUP BY ALL
