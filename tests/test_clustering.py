"""Zones and segments are converged k-means solutions no worse than a naive baseline, verified with NumPy."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from ordermill.customers.segments import segment_customers
from ordermill.deliveries import areas
from ordermill.sources.tables import SOURCE_ORDERS
from tests.support import make_dataframe, order, records, collect_tuples

HANDCRAFTED_CASES = {
    "all alike": [order(key, customer_name=f"n{key}") for key in range(9)],
    "three kinds": [
        order(
            key,
            customer_name=f"n{key}",
            order_date=date(2026, 1, 1 + key % 3),
            delivery_lon=151.1 + key % 3 / 10,
        )
        for key in range(30)
    ],
    "one degree cell": [
        order(
            key,
            customer_name=f"n{key}",
            order_amount=key,
            delivery_lon=151 + key**2 / 1_000,
        )
        for key in range(30)
    ],
}


@pytest.fixture(
    scope="module", params=["sf0.01", "awkward", "empty", *HANDCRAFTED_CASES]
)
def orders(request, spark, data_dirs):
    if request.param in HANDCRAFTED_CASES:
        return make_dataframe(spark, HANDCRAFTED_CASES[request.param])
    return SOURCE_ORDERS.read(spark, data_dirs[request.param])


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def nearest_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2).min(axis=1)


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    return (
        (points - means(points, labels)[np.unique(labels, return_inverse=True)[1]]) ** 2
    ).sum()


def test_zones_converge_and_are_no_worse_than_baseline(orders):
    valid_coords = {
        key: (lat, lon)
        for key, lat, lon in collect_tuples(
            orders, "order_id", "delivery_lat", "delivery_lon"
        )
        if lat is not None
        and lon is not None
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat or lon)
    }
    result = collect_tuples(areas.assign_zones(orders))
    assert sorted(row[0] for row in result) == sorted(valid_coords)
    assert {row[1] for row in result} == set(
        range(1, min(8, len(set(valid_coords.values()))) + 1)
    )
    if not valid_coords:
        return

    points = np.array([valid_coords[row[0]] for row in result])
    zones = np.array([row[1] for row in result])
    assigned_centroids = np.array([row[2:] for row in result])
    squared_distances = nearest_distances(points, np.unique(assigned_centroids, axis=0))
    assert np.allclose(
        ((points - assigned_centroids) ** 2).sum(axis=1), squared_distances
    )
    assert spread(points, zones) >= 0.999 * squared_distances.sum()

    cells = np.floor(points)
    densest_cells = sorted(
        Counter(map(tuple, cells)).items(), key=lambda cell: (-cell[1], cell[0])
    )[:8]
    baseline_centroids = np.array(
        [points[(cells == cell).all(axis=1)].mean(axis=0) for cell, _ in densest_cells]
    )
    assert (
        squared_distances.sum()
        <= nearest_distances(points, baseline_centroids).sum() + 1e-9
    )


def test_segments_converge_and_are_no_worse_than_baseline(orders):
    all_orders = records(orders)
    result = sorted(
        records(segment_customers(orders)),
        key=lambda row: (row["recency_days"], row["customer_name"]),
    )
    assert {row["customer_name"]: row["orders"] for row in result} == Counter(
        row["customer_name"] for row in all_orders
    )
    if not all_orders:
        return
    latest_date = max(row["order_date"] for row in all_orders)
    for customer in result[::97]:
        customer_orders = [
            row
            for row in all_orders
            if row["customer_name"] == customer["customer_name"]
        ]
        assert (
            customer["recency_days"]
            == (latest_date - max(row["order_date"] for row in customer_orders)).days
        )
        assert customer["spend"] == sum(row["order_amount"] for row in customer_orders)

    rfm = np.array(
        [
            (row["recency_days"], np.log(row["orders"]), np.log1p(float(row["spend"])))
            for row in result
        ]
    )
    points = np.divide(
        rfm - rfm.mean(axis=0),
        rfm.std(axis=0),
        out=np.zeros_like(rfm),
        where=np.ptp(rfm, axis=0) > 0,
    )
    segments = np.array([row["segment"] for row in result])
    assert set(segments) == set(range(1, min(5, len(np.unique(points, axis=0))) + 1))
    cost = spread(points, segments)
    assert nearest_distances(points, means(points, segments)).sum() >= 0.99 * cost
    recency_quintiles = np.concatenate(
        [
            [label] * len(bucket)
            for label, bucket in enumerate(np.array_split(points, 5))
        ]
    )
    assert cost <= spread(points, recency_quintiles) + 1e-9


def test_hotspots_connect_diagonally_across_equator_but_not_across_antimeridian(spark):
    diagonal = [(step, -step) for step in range(-40, 40)]
    cells = [*diagonal, (0, 11_519), (0, -11_520)]
    order_cells = [(row, col) for row, col in cells for _ in range(5)] + [(40, -40)] * 4
    orders = [
        order(0, delivery_lat=(row + 0.5) / 64, delivery_lon=(col + 0.5) / 64)
        for row, col in order_cells
    ]
    hotspots_df = areas.find_hotspots(make_dataframe(spark, orders))
    assert Counter(
        collect_tuples(
            hotspots_df, "hotspot_row", "hotspot_col", "hotspot_cells", "hotspot_orders"
        )
    ) == {
        (-40, 40, 80, 400): 80,
        (0, 11_519, 1, 5): 1,
        (0, -11_520, 1, 5): 1,
    }
