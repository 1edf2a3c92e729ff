WITH base AS (
    SELECT * EXCLUDE (run)
    FROM order_snapshots
    WHERE run = (SELECT max(run) FROM extract_runs WHERE finished_at IS NOT NULL)
), candidates AS (
    SELECT days, (SELECT max(created_at) FROM base) - to_hours(24 * days) AS since
    FROM unnest([0, 1, 7, 30, 90, 365]) AS listed(days)
), taken AS (
    SELECT days, source_orders.* FROM candidates JOIN source_orders ON coalesce(created_at > since, true)
), refreshed AS (
    FROM taken
    UNION ALL
    SELECT * FROM (SELECT days, base.* FROM candidates, base) ANTI JOIN taken USING (days, order_id)
), lacking AS (
    SELECT days, source_orders.* FROM candidates, source_orders EXCEPT FROM refreshed
)
SELECT days AS look_back_days,
    (SELECT count(*) FROM taken WHERE days = c.days) AS rows_read,
    (SELECT count(*) FROM lacking ANTI JOIN base USING (order_id) WHERE days = c.days) AS missed_new,
    (SELECT count(*) FROM lacking SEMI JOIN base USING (order_id) WHERE days = c.days) AS missed_changes,
    (SELECT count(*) FROM refreshed ANTI JOIN source_orders USING (order_id) WHERE days = c.days) AS missed_deletions,
    ((SELECT coalesce(sum(order_amount), 0) FROM refreshed WHERE days = c.days)
        - (SELECT coalesce(sum(order_amount), 0) FROM source_orders))::DECIMAL(22, 2) AS amount_error
FROM candidates c
