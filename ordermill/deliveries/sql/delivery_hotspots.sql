WITH RECURSIVE cells AS (
    SELECT floor(delivery_lat::DOUBLE * 64)::INT AS cell_row, floor(delivery_lon * 64)::INT AS cell_col,
        count(*) AS orders
    FROM source_orders
    WHERE delivery_lat BETWEEN -90 AND 90 AND delivery_lon BETWEEN -180 AND 180
        AND NOT (delivery_lat = 0 AND delivery_lon = 0) AND NOT isnan(delivery_lat + delivery_lon)
    GROUP BY 1, 2
), dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_row, cell_col) AS id FROM cells WHERE orders >= 5
), links AS (
    SELECT one.id, other.id AS neighbour
    FROM dense one JOIN dense other ON other.cell_row BETWEEN one.cell_row - 1 AND one.cell_row + 1
        AND other.cell_col BETWEEN one.cell_col - 1 AND one.cell_col + 1
), reached(origin, id) AS (
    SELECT id, id FROM dense
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (id) WHERE origin < neighbour
), grouped AS (
    SELECT id, min(origin) AS origin FROM reached GROUP BY id
)
SELECT dense.cell_row, dense.cell_col, dense.orders,
    corner.cell_row AS hotspot_row, corner.cell_col AS hotspot_col,
    count(*) OVER (PARTITION BY origin) AS hotspot_cells,
    (sum(dense.orders) OVER (PARTITION BY origin))::BIGINT AS hotspot_orders
FROM dense JOIN grouped USING (id) JOIN dense corner ON corner.id = origin
