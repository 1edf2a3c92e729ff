WITH days AS (
    SELECT order_date, sum(order_amount)::DECIMAL(22, 2) AS daily_revenue
    FROM source_orders
    WHERE order_status IN ('shipped', 'delivered')
    GROUP BY ALL
), dates AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM days
), calendar AS (
    SELECT order_date, coalesce(daily_revenue, 0)::DECIMAL(22, 2) AS daily_revenue
    FROM dates LEFT JOIN days USING (order_date)
)
SELECT *,
    CASE WHEN row_number() OVER (ORDER BY order_date) >= 7
        THEN (sum(daily_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DOUBLE / 7
    END AS avg_7_days,
    lag(daily_revenue, 364) OVER (ORDER BY order_date) AS year_ago_revenue
FROM calendar
