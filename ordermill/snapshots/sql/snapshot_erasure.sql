WITH deleted AS (
    SELECT order_id FROM order_changes GROUP BY order_id HAVING arg_max(op, change_id) = 'delete'
), stored AS (
    SELECT *, order_id IN (SELECT order_id FROM deleted) AS erased FROM order_snapshots
)
SELECT run, order_status, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(*) FILTER (NOT erased) AS rows_after,
    sum(if(erased, 0, order_amount))::DECIMAL(22, 2) AS revenue_after
FROM stored
GROUP BY ALL
