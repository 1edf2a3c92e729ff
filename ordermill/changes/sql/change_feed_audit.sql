WITH changes AS (
    SELECT change_id, order_id, changed_at, received_at, count(*) AS copies,
        epoch_us(received_at) - epoch_us(changed_at) AS delay
    FROM order_changes
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        SELECT 1
        FROM changes newer
        WHERE newer.order_id = changes.order_id AND newer.change_id > changes.change_id
            AND newer.received_at < changes.received_at
    ) AS overtaken
    FROM changes
)
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, count(*) AS changes,
    (sum(copies) - count(*))::BIGINT AS repeats, count(*) FILTER (delay > 3600000000) AS late,
    floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds, count(*) FILTER (overtaken) AS out_of_order
FROM judged
GROUP BY ALL
