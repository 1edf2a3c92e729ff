WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_name) AS first_order,
        strftime(first_order, '%Y-%m') AS cohort
    FROM source_orders
), cohorts AS (
    SELECT cohort, count(DISTINCT customer_name) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort, datediff('month', first_order, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_name) AS active_customers, sum(order_amount)::DECIMAL(22, 2) AS revenue,
    active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort)
GROUP BY cohort, months_since, cohort_size
