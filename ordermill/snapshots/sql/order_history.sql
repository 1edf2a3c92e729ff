WITH runs AS (
    SELECT run, row_number() OVER (ORDER BY run) AS run_no FROM extract_runs WHERE finished_at IS NOT NULL
), marked AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY order_id, order_status, order_amount, customer_rating, shipping_address ORDER BY run
    ) AS stretch
    FROM order_snapshots JOIN runs USING (run)
), stretches AS (
    SELECT order_id, order_status, order_amount, customer_rating, shipping_address, stretch,
        min(run) AS valid_from_run, max(run_no) AS last_run_no
    FROM marked
    GROUP BY ALL
)
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY valid_from_run))::INT AS version,
    valid_from_run, run AS valid_to_run, order_status, order_amount, customer_rating, shipping_address
FROM stretches LEFT JOIN runs ON run_no = last_run_no + 1
