WITH runs AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS previous_run
    FROM extract_runs
    WHERE finished_at IS NOT NULL
), months AS (
    SELECT run, strftime(order_date, '%Y-%m') AS month, count(*) AS orders, sum(order_amount) AS revenue
    FROM order_snapshots
    WHERE order_status = 'delivered'
    GROUP BY ALL
), sides AS (
    SELECT runs.*, month, orders AS side_orders, revenue AS side_revenue, months.run = runs.run AS is_own
    FROM runs JOIN months ON months.run IN (runs.run, previous_run)
)
SELECT run, month, sum(if(is_own, side_orders, 0))::BIGINT AS orders,
    sum(if(is_own, side_revenue, 0))::DECIMAL(22, 2) AS revenue,
    (sum(if(is_own, side_orders, -side_orders)) FILTER (previous_run IS NOT NULL))::BIGINT AS order_change,
    (sum(if(is_own, side_revenue, -side_revenue)) FILTER (previous_run IS NOT NULL))::DECIMAL(22, 2)
        AS revenue_change
FROM sides
GROUP BY run, month
