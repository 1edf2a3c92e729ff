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
), centred AS (
    SELECT order_date - DATE '2000-01-01' AS day, dayofweek(order_date) AS weekday,
        daily_revenue::DOUBLE AS revenue,
        avg(day) OVER (PARTITION BY weekday) AS mean_day,
        avg(revenue) OVER (PARTITION BY weekday) AS mean_revenue
    FROM calendar
), trend AS (
    SELECT regr_slope(revenue - mean_revenue, day - mean_day) AS slope FROM centred
), levels AS (
    SELECT weekday, avg(revenue - day * (SELECT slope FROM trend)) AS level FROM centred GROUP BY weekday
), future AS (
    SELECT max(order_date) + unnest(range(1, 29))::INT AS forecast_date FROM calendar HAVING count(*) >= 14
)
SELECT forecast_date,
    level + (forecast_date - DATE '2000-01-01') * (SELECT slope FROM trend) AS forecast_revenue
FROM future JOIN levels ON weekday = dayofweek(forecast_date)
