WITH newest AS (
    SELECT run FROM extract_runs WHERE finished_at IS NOT NULL ORDER BY run DESC LIMIT 2
), stored AS (
    SELECT *, run IN (SELECT run FROM newest) OR run > ALL (SELECT run FROM newest) AS kept
    FROM order_snapshots
)
SELECT run, if(kept, 'kept', 'deleted') AS action, count(*) AS rows_before,
    count(*) FILTER (kept) AS rows_after, sum(if(kept, order_amount, 0))::DECIMAL(22, 2) AS revenue_after
FROM stored
GROUP BY ALL
