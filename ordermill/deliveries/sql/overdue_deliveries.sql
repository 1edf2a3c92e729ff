WITH parts AS (
    SELECT *,
        regexp_full_match(
            ' ' || delivery_window, '( -?\d{1,3} years?)?( -?\d{1,3} mons?)?( -?\d{1,3} days?)?( \d\d:\d\d:\d\d)?'
        ) AS readable,
        coalesce(try_cast(regexp_extract(delivery_window, '(-?\d+) year', 1) AS INT), 0) AS years,
        coalesce(try_cast(regexp_extract(delivery_window, '(-?\d+) mon', 1) AS INT), 0) AS months,
        coalesce(try_cast(regexp_extract(delivery_window, '(-?\d+) day', 1) AS INT), 0) AS days,
        string_split(coalesce(nullif(regexp_extract(delivery_window, '\d\d:\d\d:\d\d'), ''), '0:0:0'), ':')
            ::INT[] AS clock
    FROM source_orders
    WHERE order_status IN ('pending', 'processing', 'shipped')
)
SELECT order_id, order_status,
    CASE WHEN readable THEN (
        (created_at AT TIME ZONE 'UTC') + to_months(years * 12 + months) + to_days(days)
            + to_seconds(clock[1] * 3600 + clock[2] * 60 + clock[3])
    ) AT TIME ZONE 'UTC' END AS due_at,
    due_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS overdue
FROM parts
