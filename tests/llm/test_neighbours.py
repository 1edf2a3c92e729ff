"""Test the projection forest's approximate nearest-neighbour results against an exact search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ordermill.llm import neighbours
from ordermill.llm.forest import ProjectionForest
from ordermill.llm.neighbours import ForestIndex
from tests.support import collect_tuples


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("other") for name in ("length", "leaves", "score")}
    )


def search(vectors_df, k, **options):
    neighbours_df = ForestIndex.build(vectors_df, k, **options).search(
        vectors_df.filter("vec_id % 20 = 0")
    )
    return sorted(collect_tuples(neighbours_df, "query_id", "rank", "vec_id", "score"))


@pytest.mark.parametrize("shape", ["uniform", "clustered", "crowded"])
def test_recall_against_brute_force(spark, monkeypatch, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(8000, 24))
    if shape == "clustered":
        matrix += 4 * rng.normal(size=(40, 24))[np.arange(8000) // 200]
        matrix *= rng.lognormal(0, 0.5, (8000, 1))
    if shape == "crowded":
        matrix[::3] = matrix[0] * 2
        monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
    matrix = matrix.astype(np.float32).astype(float)
    results = np.array(
        search(vectors(spark, enumerate(matrix.tolist())), 10, trees=8, leaf_rows=128)
    ).reshape(400, 10, 4)

    dot_products = (matrix[::20, None] * matrix).sum(axis=2)
    dot_products[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    expected_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :10]
    actual_ids = results[:, :, 2].astype(int)
    assert (actual_ids[:, :, None] == expected_ids[:, None]).any(axis=2).mean() >= 0.9
    assert results[:, :, 3] == pytest.approx(
        np.take_along_axis(dot_products, actual_ids, axis=1), rel=1e-12
    )
    assert (results[:, :, 1] == np.arange(1, 11)).all()
    assert (np.diff(results[:, :, 3]) <= 0).all()


def test_nearest_leaves_starts_with_query_leaves_and_visits_all():
    points = np.random.default_rng(0).normal(size=(500, 8))
    forest = ProjectionForest.grow(points[1:], trees=3, depth=4)
    visit_order = list(forest.nearest_leaves(points[0]))
    assert visit_order[:3] == forest.leaves_of(points[:1])[0].tolist()
    assert sorted(visit_order) == list(range(48))


def test_skips_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (0, [0, 1]),
        (3, [2, 1]),
        (2, [2, 5]),
        (1, [2, 1]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += [
        (20, None),
        (40, [0, 0]),
        (60, [9, None]),
        (80, [9, np.nan]),
        (100, [np.inf, 1]),
    ]
    rows += [(120, []), (140, [9] * 3)]
    assert search(vectors(spark, rows), 20) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_results_without_queries_or_candidates(spark, rows):
    assert search(vectors(spark, rows), 5) == []
