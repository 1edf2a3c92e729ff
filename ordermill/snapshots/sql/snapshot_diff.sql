WITH base AS (
    SELECT * EXCLUDE (run)
    FROM order_snapshots
    WHERE run = (SELECT max(run) FROM extract_runs WHERE finished_at IS NOT NULL)
), compared AS (
    SELECT coalesce(old.order_id, new.order_id) AS order_id,
        CASE WHEN old.order_id IS NULL THEN 'added' WHEN new.order_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        [
            if(old.order_uuid IS DISTINCT FROM new.order_uuid, 'order_uuid', NULL),
            if(old.customer_name IS DISTINCT FROM new.customer_name, 'customer_name', NULL),
            if(old.shipping_address IS DISTINCT FROM new.shipping_address, 'shipping_address', NULL),
            if(old.order_amount IS DISTINCT FROM new.order_amount, 'order_amount', NULL),
            if(old.customer_rating IS DISTINCT FROM new.customer_rating, 'customer_rating', NULL),
            if(old.is_repeat_customer IS DISTINCT FROM new.is_repeat_customer, 'is_repeat_customer', NULL),
            if(old.order_date IS DISTINCT FROM new.order_date, 'order_date', NULL),
            if(old.created_at IS DISTINCT FROM new.created_at, 'created_at', NULL),
            if(old.delivery_window IS DISTINCT FROM new.delivery_window, 'delivery_window', NULL),
            if(old.product_metadata IS DISTINCT FROM new.product_metadata, 'product_metadata', NULL),
            if(old.promo_codes IS DISTINCT FROM new.promo_codes, 'promo_codes', NULL),
            if(old.order_status IS DISTINCT FROM new.order_status, 'order_status', NULL),
            if(old.delivery_lat IS DISTINCT FROM new.delivery_lat, 'delivery_lat', NULL),
            if(old.delivery_lon IS DISTINCT FROM new.delivery_lon, 'delivery_lon', NULL)
        ] AS differing,
        (coalesce(new.order_amount, 0) - coalesce(old.order_amount, 0))::DECIMAL(13, 2) AS amount_change
    FROM base old FULL JOIN source_orders new ON old.order_id = new.order_id
)
SELECT order_id, change,
    [name FOR name IN differing IF name IS NOT NULL AND change = 'changed'] AS changed_columns, amount_change
FROM compared
WHERE list_count(differing) > 0
