"""Spatial clustering of delivery coordinates into hotspots and zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    desc,
    element_at,
    explode,
    floor,
    lit,
    min_by,
)

from ordermill.operators.components import with_component
from ordermill.operators.kmeans import fit_centres, with_nearest_cluster
from ordermill.operators.skew import with_group_totals
from ordermill.sources.storage import materialize

CELLS_PER_DEGREE = 64
MIN_DENSE_CELL_ORDERS = 5
NUM_ZONES = 8
TOLERANCE = 0.0005

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def positions(orders: DataFrame) -> DataFrame:
    """Return ``order_id``, ``lat`` and ``lon`` for orders with valid coordinates, excluding (0, 0)."""
    lat = F.col("delivery_lat")
    lon = F.col("delivery_lon")
    valid_orders = orders.filter(
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    return valid_orders.select(
        "order_id", lat.cast("double").alias("lat"), lon.alias("lon")
    )


def find_hotspots(
    orders: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    min_orders: int = MIN_DENSE_CELL_ORDERS,
) -> DataFrame:
    """Assign each dense grid cell to a hotspot, which is a connected component of adjacent dense cells.

    A hotspot is identified by its first cell, ordered by row and then column.
    """
    row, col = F.col("cell_row"), F.col("cell_col")
    grid = positions(orders).groupBy(
        floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_row"),
        floor(F.col("lon") * cells_per_degree).cast("int").alias("cell_col"),
    )
    cells = grid.agg(count("*").alias("orders"), _cell_id(row, col).alias("node"))
    dense_cells = materialize(
        cells.filter(F.col("orders") >= min_orders), "dense-cells"
    )

    neighbour_id = explode(
        array(
            *(_cell_id(row + d_row, col + d_col) for d_row, d_col in _NEIGHBOUR_OFFSETS)
        )
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), neighbour_id.alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    return with_group_totals(
        with_component(dense_cells, edges),
        ["component"],
        F.min(row).alias("hotspot_row"),
        min_by(col, "node").alias("hotspot_col"),
        count("*").alias("hotspot_cells"),
        F.sum("orders").alias("hotspot_orders"),
    ).drop("node", "component")


def assign_zones(orders: DataFrame, num_zones: int = NUM_ZONES) -> DataFrame:
    """Return the k-means zone and its centroid for each order with valid coordinates.

    Zones are numbered from 1, south to north. Centroids are initialised from the one-degree cells with
    the most orders. Distance is Euclidean, in degrees.
    """
    points = positions(orders)
    degree_cells = points.groupBy(
        floor("lat").alias("south"), floor("lon").alias("west")
    ).agg(count("*").alias("orders"), avg("lat").alias("lat"), avg("lon").alias("lon"))
    initial_centroids = [
        (cell.lat, cell.lon)
        for cell in degree_cells.orderBy(desc("orders"), "south", "west").take(
            num_zones
        )
    ]
    centroids = sorted(
        fit_centres(
            points.select("lat", "lon"), initial_centroids, num_zones, TOLERANCE
        )
    )
    centroid = element_at(
        lit([list(point) for point in centroids]).cast("array<array<double>>"),
        F.col("cluster"),
    )
    return with_nearest_cluster(points, ["lat", "lon"], centroids).select(
        "order_id",
        F.col("cluster").alias("zone"),
        centroid[0].alias("centre_lat"),
        centroid[1].alias("centre_lon"),
    )


def _cell_id(row: Column, col: Column) -> Column:
    """Return a unique cell ID that sorts by row and then column."""
    return row.cast("long") * 2**32 + col
