SELECT * EXCLUDE (run), run AS restored_run, (SELECT max(order_id) + 1 FROM order_snapshots) AS next_order_id
FROM order_snapshots
WHERE run = (SELECT max(run) FROM extract_runs WHERE finished_at IS NOT NULL)
