WITH polled AS (
    SELECT *, ceil(epoch_us(committed_at) / (poll_minutes * 60e6))::BIGINT AS poll
    FROM (SELECT *, unnest([1, 15, 60, 1440]) AS poll_minutes FROM change_commits)
), marked AS (
    SELECT *, max(change_id) OVER (
        PARTITION BY poll_minutes ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM polled
)
SELECT poll_minutes, count(*) AS changes, count(*) FILTER (change_id <= mark) AS lost_changes,
    count(DISTINCT transaction_id) FILTER (change_id <= mark) AS affected_transactions,
    coalesce(max(mark - change_id + 1) FILTER (change_id <= mark), 0) AS look_back_ids
FROM marked
GROUP BY ALL
