"""K-means with explicit initial centres, a cost-based convergence criterion and no empty clusters.

MLlib's k-means supports none of these. Each iteration is a single aggregation with one output row per centre.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    struct,
    when,
)

from ordermill.functions.numbers import clamp
from ordermill.session import map_concurrently

Point = tuple[float, ...]

# Cap the warm-start grid size to bound the data collected to the driver, regardless of the input.
_MAX_GRID_CELLS = 720**2
_WARM_START_ITERATIONS = 100


@dataclass(frozen=True)
class _Clustering:
    """The centres of the non-empty clusters, the means of their points, and the sum of squared distances."""

    centres: list[Point]
    means: list[Point]
    cost: float


def fit_centres(
    points: DataFrame,
    initial_centres: Sequence[Point],
    k: int,
    tolerance: float,
    cell_size: float = 0.5,
) -> list[Point]:
    """Run k-means until the relative cost reduction from another iteration would be at most ``tolerance``.

    Every column of ``points`` is a coordinate. The result has ``k`` centres, or one per distinct
    point if there are fewer, and its cost never exceeds that of ``initial_centres``. To avoid most full scans,
    the centres are warm-started on a grid around the origin with cells of width ``cell_size``.
    """
    if not initial_centres:
        return []
    candidates = [
        initial_centres,
        _warm_start_centres(points, initial_centres, cell_size),
    ]
    clusterings = map_concurrently(
        points.sparkSession, partial(_reseed_empty_clusters, points, k=k), candidates
    )
    current = min(clusterings, key=lambda clustering: clustering.cost)
    while True:
        updated = _reseed_empty_clusters(points, current.means, k)
        if updated.cost >= current.cost * (1 - tolerance):
            return current.centres
        current = updated


def with_nearest_cluster(
    df: DataFrame, feature_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add the nearest centre's 1-based ``cluster`` index and ``squared_distance``. Ties go to the first centre."""
    distances = {
        f"_to_{cluster_id}": expr(
            " + ".join(
                f"pow(`{column}` - ({coord!r}D), 2)"
                for column, coord in zip(feature_cols, centre)
            )
        )
        for cluster_id, centre in enumerate(centres, start=1)
    }
    null_double = lit(None).cast("double")
    nearest_ids = (
        when(col(name) == col("squared_distance"), n)
        for n, name in enumerate(distances, start=1)
    )
    return (
        df.withColumns(distances)
        .withColumn("squared_distance", least(null_double, null_double, *distances))
        .withColumn("cluster", coalesce(*nearest_ids, null_double.cast("int")))
        .drop(*distances)
    )


def _cell_means(points: DataFrame, cell_size: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each grid cell. Out-of-range points go to the boundary cells."""
    feature_cols = points.columns
    grid_radius = int(_MAX_GRID_CELLS ** (1 / len(feature_cols)) / 2)
    cell_indices = (
        clamp(floor(col(column) / cell_size), -grid_radius, grid_radius - 1)
        for column in feature_cols
    )
    cells = points.groupBy(*cell_indices).agg(
        *(avg(column).alias(column) for column in feature_cols),
        count("*").alias("_weight"),
    )
    cell_stats = (
        cells.select(*feature_cols, "_weight").toArrow().to_pandas().to_numpy(float)
    )
    return cell_stats[:, :-1], cell_stats[:, -1]


def _warm_start_centres(
    points: DataFrame, initial_centres: Sequence[Point], cell_size: float
) -> list[Point]:
    """Return nearly converged starting centres by running weighted k-means on the grid cell means."""
    means, weights = _cell_means(points, cell_size)
    centres = np.array(initial_centres)
    for _ in range(_WARM_START_ITERATIONS):
        assignments = np.argmin(
            [((means - centre) ** 2).sum(axis=1) for centre in centres], axis=0
        )
        previous_centres = centres.copy()
        for index in np.unique(assignments):
            centres[index] = np.average(
                means[assignments == index],
                axis=0,
                weights=weights[assignments == index],
            )
        if np.array_equal(previous_centres, centres):
            break
    return [tuple(centre) for centre in centres.tolist()]


def _reseed_empty_clusters(
    points: DataFrame, centres: Sequence[Point], k: int
) -> _Clustering:
    """Evaluate ``centres``, reseeding missing or empty clusters with the points farthest from their nearest centre."""
    clustering = _evaluate_centres(points, centres)
    while len(clustering.centres) < k and clustering.cost > 0:
        assigned = with_nearest_cluster(points, points.columns, clustering.centres)
        _, *farthest = assigned.agg(
            F.max(struct("squared_distance", *points.columns))
        ).first()[0]
        clustering = _evaluate_centres(points, [*clustering.centres, tuple(farthest)])
    return clustering


def _evaluate_centres(points: DataFrame, centres: Sequence[Point]) -> _Clustering:
    # Clamp so that the mean of identical points is exact despite floating-point summation error.
    mean = array(
        *(clamp(avg(column), F.min(column), F.max(column)) for column in points.columns)
    )
    clusters = sorted(
        with_nearest_cluster(points, points.columns, centres)
        .groupBy("cluster")
        .agg(mean.alias("mean"), F.sum("squared_distance").alias("cost"))
        .collect()
    )
    return _Clustering(
        centres=[centres[row.cluster - 1] for row in clusters],
        means=[tuple(row.mean) for row in clusters],
        cost=sum(row.cost for row in clusters),
    )
