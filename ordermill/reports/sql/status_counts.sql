SELECT order_status, count(*) AS count FROM source_orders GROUP BY ALL
