WITH runs AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS previous_run
    FROM extract_runs
    WHERE finished_at IS NOT NULL
), pairs AS (
    SELECT *,
        (SELECT count(*) FROM order_snapshots stored WHERE stored.run = runs.run) AS size,
        (SELECT count(*) FROM order_snapshots stored WHERE stored.run = previous_run) AS previous_size,
        unnest(['order_status', 'customer_rating', 'is_repeat_customer', 'delivery_window', 'customer_name'])
            AS column_name
    FROM runs
    WHERE previous_run IS NOT NULL
), cells AS (
    SELECT run, 'order_status' AS column_name, order_status AS value FROM order_snapshots
    UNION ALL SELECT run, 'customer_rating', customer_rating::VARCHAR FROM order_snapshots
    UNION ALL SELECT run, 'is_repeat_customer', is_repeat_customer::VARCHAR FROM order_snapshots
    UNION ALL SELECT run, 'delivery_window', delivery_window FROM order_snapshots
    UNION ALL SELECT run, 'customer_name', customer_name FROM order_snapshots
), counted AS (
    SELECT pairs.*, value, count(*) FILTER (cells.run = pairs.run) AS later,
        count(*) FILTER (cells.run = previous_run) AS earlier
    FROM pairs LEFT JOIN cells ON cells.column_name = pairs.column_name AND cells.run IN (pairs.run, previous_run)
    GROUP BY ALL
)
SELECT run, column_name, previous_run,
    round(sum(abs(later / nullif(size, 0) - earlier / nullif(previous_size, 0))) / 2, 9) AS distance,
    count(*) FILTER (later > 0 AND earlier = 0) AS new_values,
    count(*) FILTER (earlier > 0 AND later = 0) AS lost_values
FROM counted
GROUP BY ALL
