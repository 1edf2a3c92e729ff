WITH RECURSIVE named AS (
    SELECT * FROM source_orders WHERE customer_name NOT IN ('', 'Guest Checkout')
), names AS (
    SELECT customer_name, min(order_id) AS id, count(*) AS orders FROM named GROUP BY customer_name
), homes AS (
    SELECT DISTINCT id, shipping_address FROM named JOIN names USING (customer_name) WHERE shipping_address <> ''
), links AS (
    SELECT DISTINCT one.id, other.id AS neighbour FROM homes one JOIN homes other USING (shipping_address)
), reached(origin, id) AS (
    SELECT id, id FROM names
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (id) WHERE origin < neighbour
), grouped AS (
    SELECT id, min(origin) AS group_id FROM reached GROUP BY id
)
SELECT customer_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_names,
    (sum(orders) OVER (PARTITION BY group_id))::BIGINT AS group_orders
FROM names JOIN grouped USING (id)
