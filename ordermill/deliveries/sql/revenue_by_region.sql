SELECT nullif(upper(regexp_extract(shipping_address, ', ([A-Za-z]{2,3}) ([0-9]{4}) *$', 1)), '') AS state,
    nullif(regexp_extract(shipping_address, ', ([A-Za-z]{2,3}) ([0-9]{4}) *$', 2), '') AS postcode,
    count(*) AS orders, count(DISTINCT customer_name) AS customers,
    sum(order_amount)::DECIMAL(22, 2) AS revenue
FROM source_orders
WHERE order_status IN ('shipped', 'delivered')
GROUP BY ALL
