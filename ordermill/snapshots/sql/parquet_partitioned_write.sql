SELECT * FROM source_orders
