WITH base AS (
    SELECT * EXCLUDE (run)
    FROM order_snapshots
    WHERE run = (SELECT max(run) FROM extract_runs WHERE finished_at IS NOT NULL)
), unmatched AS (
    (FROM base EXCEPT ALL FROM source_orders) UNION ALL (FROM source_orders EXCEPT ALL FROM base)
)
SELECT order_date, count(*) FILTER (in_base) AS base_rows, count(*) FILTER (NOT in_base) AS current_rows,
    order_date NOT IN (SELECT order_date FROM unmatched) AS identical
FROM (SELECT order_date, true AS in_base FROM base UNION ALL SELECT order_date, false FROM source_orders)
GROUP BY order_date
