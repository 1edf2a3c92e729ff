SELECT count(*) AS total_rows FROM source_orders
