"""Tests that physical plans use the pruning, pushdown and shared scans needed for large tables."""

import re

import pytest

from ordermill.registry import named_queries
from ordermill.snapshots.root import SnapshotRoot
from ordermill.snapshots.runs import current_snapshot
from ordermill.sources.tables import EXTRACT_RUNS, ORDER_SNAPSHOTS
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, data_dirs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: physical_plan(
            named_queries()[name](spark, data_dirs["sf0.01"])
        )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("revenue_by_status", {"order_amount", "order_status"}, ""),
        (
            "monthly_delivered_revenue",
            {"order_amount", "order_date", "order_status"},
            "EqualTo(order_status",
        ),
        (
            "monthly_rated_trend",
            {"order_amount", "customer_rating", "order_date", "order_status"},
            "IsNotNull(customer_rating)",
        ),
        (
            "running_revenue",
            {"order_amount", "order_date", "order_status"},
            "In(order_status",
        ),
        (
            "category_breakdown",
            {"order_amount", "product_metadata"},
            "IsNotNull(product_metadata)",
        ),
        (
            "snapshot_as_of_report",
            {"order_amount", "order_status", "run"},
            "EqualTo(run",
        ),
    ],
)
def test_single_scan_uses_column_pruning_and_predicate_pushdown(
    plan_of, name, columns, pushed
):
    ((pushed_filters, read_schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan_of(name)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert pushed in pushed_filters


@pytest.mark.parametrize(
    ("name", "scans"), [("dq_report", 2), ("dq_custom_rules", 1), ("column_profile", 1)]
)
def test_checks_share_one_scan_per_table_without_expand(plan_of, name, scans):
    plan = plan_of(name)
    assert plan.count("FileScan") == scans and "Expand" not in plan


def test_top_skus_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_skus_per_category"))


def test_run_and_status_filters_prune_partitions(spark, folder, data_dirs):
    data_dir = data_dirs["sf0.001"]
    root = SnapshotRoot.from_table(
        ORDER_SNAPSHOTS.read(spark, data_dir), folder / "root"
    )
    shipped_df = current_snapshot(
        root.read(), EXTRACT_RUNS.read(spark, data_dir)
    ).filter("order_status = 'shipped'")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (partition_filters,) = re.findall(
            r"PartitionFilters: \[(.*?)\]", physical_plan(shipped_df)
        )
    assert (
        re.search(r"run#\d+ = 2", partition_filters)
        and "= shipped" in partition_filters
    )
