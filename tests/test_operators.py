"""Tests comparing the generic operators with brute-force results on skewed data."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, struct

from ordermill.operators import skew
from ordermill.operators.components import with_component
from ordermill.operators.kmeans import fit_centres, with_nearest_cluster
from ordermill.operators.ordered import (
    with_preceding_aggregate,
    with_range_bucket,
    with_row_number,
)
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.skew import Lookup, compute_skew_boundaries, with_group_totals
from tests.support import physical_plan, settings, collect_tuples


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return (group, place, value) rows, a third of them with one hot key and a sixth with a null key."""
    rng = Random(1)
    groups = (
        ["hot"] * 2_000
        + [None] * 1_000
        + [f"g{rng.randrange(900)}" for _ in range(3_000)]
    )
    sort_keys = rng.sample(range(-(2**61), 2**61), len(groups))
    return [
        (group, sort_key, rng.choice((None, *range(50))))
        for group, sort_key in zip(groups, sort_keys)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return spark.createDataFrame(
        skewed_rows, "group string, place long, value long"
    ).cache()


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("aggregate", "brute_force"), [(F.sum, sum), (F.min, min), (F.max, max)]
)
def test_preceding_aggregates_span_range_boundaries_in_skewed_groups(
    skewed, skewed_rows, aggregate, brute_force
):
    preceding_values, expected = defaultdict(list), {}
    for group, sort_key, value in sorted(skewed_rows, key=lambda row: row[1]):
        expected[sort_key] = (
            brute_force(preceding_values[group]) if preceding_values[group] else None
        )
        preceding_values[group] += [] if value is None else [value]
    result_df = with_preceding_aggregate(
        skewed, "earlier", aggregate, col("value"), ["place"], ["group"]
    )
    assert sorted(collect_tuples(result_df, "place", "earlier")) == sorted(
        expected.items()
    )


def test_skew_boundaries_split_only_large_groups(skewed):
    boundaries_per_group = Counter(
        boundary[0]
        for boundary in compute_skew_boundaries(skewed, ["group"], ["place"])
    )
    assert len(boundaries_per_group) == 2
    assert min(boundaries_per_group.values()) >= 3


def test_row_numbers_are_contiguous_and_distributed_across_partitions(
    spark, skewed, skewed_rows
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number(
            skewed, "serial", ["place"], start=2**40
        ).withColumn("task", spark_partition_id())
        rows = sorted(collect_tuples(numbered_df, "place", "serial", "task"))
    assert [row_number for _, row_number, _ in rows] == list(
        range(2**40, 2**40 + len(skewed_rows))
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


def test_row_numbers_order_strings_by_code_point(spark):
    words = [f"{char}{number}" for char in 'aZé"\\￿🌿' for number in range(60)]
    numbered_df = with_row_number(
        spark.createDataFrame([(word,) for word in words], "word string"),
        "serial",
        ["word"],
    )
    assert collect_tuples(numbered_df.orderBy("serial"), "word") == [
        (word,) for word in sorted(words)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 100])
def test_range_bucket_equals_number_of_boundaries_below_value(spark, count):
    boundaries = [(3 * i,) for i in range(count)]
    bucketed_df = with_range_bucket(
        spark.range(-2, 3 * count + 2), "number", struct("id"), boundaries
    )
    assert all(
        bucket == sum(boundary < value for (boundary,) in boundaries)
        for value, bucket in collect_tuples(bucketed_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_limit", [skew.BROADCAST_LIMIT_BYTES, 0])
def test_lookup_matches_null_safe_join_above_and_below_broadcast_limit(
    skewed, monkeypatch, how, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    lookup_df = skewed.groupBy(col("group").alias("key")).count().filter("count <> 3")
    expected_df = skewed.join(lookup_df, col("group").eqNullSafe(col("key")), how).drop(
        "key"
    )
    assert Counter(
        collect_tuples(Lookup(lookup_df, ["key"]).join(skewed, how, ["group"]))
    ) == Counter(collect_tuples(expected_df))


def test_lookup_above_broadcast_limit_avoids_partition_skew(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        result_df = with_group_totals(skewed, ["group"], F.count("*").alias("size"))
        assert "SortMergeJoin" in physical_plan(result_df)
        assert get_max_partition_fraction(result_df) < 0.2


@pytest.mark.parametrize("broadcast_limit", [skew.BROADCAST_LIMIT_BYTES, 0])
def test_exact_quantiles(skewed, skewed_rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    probabilities = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    values_by_group = defaultdict(list)
    for group, _, value in skewed_rows:
        values_by_group[group] += [] if value is None else [value]
    expected = {
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p) - 1]
                for p in probabilities.values()
            ),
        )
        for group, values in values_by_group.items()
        if values
    }
    result_df = exact_quantiles(
        skewed.dropna(subset="value"),
        "group",
        "value",
        floor(col("value") / 7),
        probabilities,
    )
    assert set(collect_tuples(result_df)) == expected


def brute_force_components(nodes, edges) -> set[frozenset]:
    components = {
        node: {node}
        for node in [*nodes, *(endpoint for edge in edges for endpoint in edge)]
    }
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {frozenset(components[node] & set(nodes)) for node in nodes}


@pytest.mark.parametrize(
    ("label", "node_type", "edges_per_chunk"),
    [(int, "long", 40), (str, "string", 10_000)],
)
def test_connected_components_of_path_star_and_random_graphs(
    spark, label, node_type, edges_per_chunk
):
    rng = Random(2)
    path_edges = pairwise(rng.sample(range(600), 600))
    star_edges = ((1_000, leaf) for leaf in range(1_001, 1_400))
    random_edges = (
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_600)) for _ in range(280)
    )
    edges = [
        (label(a), label(b))
        for a, b in [*path_edges, *star_edges, *random_edges, (700, 700)]
    ]
    rng.shuffle(edges)
    nodes = [label(node) for node in range(2_500)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        components_df = with_component(
            spark.createDataFrame([(node,) for node in nodes], f"node {node_type}"),
            spark.createDataFrame(edges, f"a {node_type}, b {node_type}"),
            edges_per_chunk,
        )
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(components_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        nodes, edges
    )


def test_kmeans_reinitializes_empty_clusters(spark):
    points_df = spark.createDataFrame(
        [(float(x), 0.0) for x in (0, 1, 10, 11, 20, 21)], "x double, y double"
    )
    centres = fit_centres(
        points_df, [(0.0, 0.0), (0.0, 0.0), (500.0, 500.0)], k=3, tolerance=0.001
    )
    assert sorted(centres) == [(0.5, 0.0), (10.5, 0.0), (20.5, 0.0)]


def test_kmeans_returns_one_centre_per_distinct_point_when_fewer_than_k(spark):
    points_df = spark.createDataFrame([(0.1,)] * 7 + [(0.7,)] * 3, "x double")
    centres = fit_centres(points_df, [(0.3,)], k=5, tolerance=0.001)
    assert sorted(centres) == [(0.1,), (0.7,)]
    assert set(
        collect_tuples(with_nearest_cluster(points_df, ["x"], sorted(centres)))
    ) == {(0.1, 0.0, 1), (0.7, 0.0, 2)}
