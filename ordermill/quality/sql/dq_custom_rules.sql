WITH outcomes AS (
    SELECT 'date_not_after_creation' AS rule, order_date <= (created_at AT TIME ZONE 'UTC')::DATE AS holds
    FROM staged_orders
    UNION ALL
    SELECT 'coordinates_paired', (delivery_lat IS NULL) = (delivery_lon IS NULL) FROM staged_orders
    UNION ALL
    SELECT 'latitude_in_range', delivery_lat BETWEEN -90 AND 90 FROM staged_orders
    UNION ALL
    SELECT 'promo_codes_distinct', list_unique(promo_codes) = list_count(promo_codes) FROM staged_orders
), rules(rule) AS (
    VALUES ('date_not_after_creation'), ('coordinates_paired'), ('latitude_in_range'), ('promo_codes_distinct')
)
SELECT rules.rule, count(*) FILTER (NOT holds) AS observed,
    count(outcomes.rule) - count(holds) AS unknown_rows, observed = 0 AS passed
FROM rules LEFT JOIN outcomes ON rules.rule = outcomes.rule
GROUP BY rules.rule
