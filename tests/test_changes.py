"""CDC merges and incrementally maintained tables tolerate duplicates, out-of-order events and crashes."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from ordermill.changes import timeline, totals
from ordermill.changes.queries import daily_revenue_refresh
from ordermill.changes.replica import Replica
from ordermill.schema import CHANGE_SCHEMA, ORDER_COLUMNS, STAGED_SCHEMA
from ordermill.sources.storage import shared_folder
from ordermill.sources.tables import ORDER_CHANGES, SOURCE_ORDERS
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    make_dataframe,
    order,
    records,
    settings,
    staged,
    collect_tuples,
)


@pytest.fixture(scope="module")
def orders(spark, data_dirs):
    return SOURCE_ORDERS.read(spark, data_dirs["awkward"])


@pytest.fixture(scope="module")
def changes(spark, data_dirs):
    return ORDER_CHANGES.read(spark, data_dirs["awkward"])


@pytest.fixture(scope="module")
def batches(spark, changes):
    """Split the change events into five batches in random order."""
    rows = records(changes)
    Random(5).shuffle(rows)
    return [make_dataframe(spark, rows[start::5], CHANGE_SCHEMA) for start in range(5)]


def test_changes_are_classified_against_previous_state(spark):
    events = [
        change(1, "update", 1),
        change(2, "update", 1, hours=1, order_status="refunded", order_amount="4.00"),
        change(3, "delete", 1, hours=2),
        change(4, "delete", 1, hours=3),
        change(5, "insert", 1, hours=4),
    ]
    orders = make_dataframe(spark, [order(1)])
    changes = make_dataframe(
        spark, [*events, *events, change(6, "update", 2)], CHANGE_SCHEMA
    )
    assert sorted(
        collect_tuples(timeline.summarize_change_effects(orders, changes))
    ) == [
        ("delete_of_absent", None, None, 1, 0),
        ("deleted", "refunded", None, 1, -4),
        ("no_effect", "delivered", "delivered", 1, 0),
        ("returned", None, "delivered", 1, 10),
        ("update_of_unknown", None, "delivered", 1, 10),
        ("updated", "delivered", "refunded", 1, -6),
    ]
    timeline_df = (
        timeline.order_timeline(orders, changes)
        .filter("order_id = 1")
        .orderBy("change_id")
    )
    hour = timedelta(hours=1)
    assert collect_tuples(timeline_df, "change_id", "valid_to") == [
        (None, NOON),
        (1, NOON + hour),
        (2, NOON + 2 * hour),
        (5, None),
    ]


def test_late_change_does_not_restore_order_deleted_before_compaction(spark, folder):
    replica = Replica(folder, max_deltas=1)
    replica.start_from(make_dataframe(spark, [order(1), order(2)]))
    replica.apply(
        make_dataframe(
            spark, [change(9, "delete", 1), change(8, "delete", 2)], CHANGE_SCHEMA
        )
    )
    replica.compact_if_due()
    replica.apply(
        make_dataframe(
            spark, [change(5, "update", 1), change(10, "update", 2)], CHANGE_SCHEMA
        )
    )
    assert collect_tuples(replica.read(), "order_id", "last_change_id") == [(2, 10)]


def test_daily_revenue_refresh_is_idempotent(spark, folder, data_dirs, orders, changes):
    totals_table = totals.daily_totals(folder)
    totals_table.start_from(orders)
    totals.refresh_daily_revenue(totals_table, changes)
    rerun_df = totals.refresh_daily_revenue(totals_table, changes)
    assert rerun_df.filter("revenue_before <> daily_revenue").isEmpty()
    expected_df = daily_revenue_refresh(spark, data_dirs["awkward"])
    assert_same_rows(
        *(
            df.filter("daily_revenue > 0").drop("revenue_before")
            for df in (rerun_df, expected_df)
        )
    )


def test_small_batch_scans_small_fraction_of_sorted_replica(spark, folder):
    num_rows = 2_000_000
    deleted_keys = [7, 900_000, *range(1_999_990, 1_999_998)]
    replica = Replica(folder, sorted_by_key=True)
    replica.start_from(
        spark.range(num_rows).selectExpr(f"id * 7919 % {num_rows} AS order_id")
    )
    initial_version = replica.version()
    replica.apply(
        make_dataframe(
            spark, [change(key, "delete", key) for key in deleted_keys], CHANGE_SCHEMA
        )
    )
    transitions_df = replica.transitions(since=initial_version).select(
        "before.order_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(row.order_id for row in transitions_df.collect()) == deleted_keys
    scans = transitions_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        < num_rows / 20
    )


def test_compaction_cleans_scratch_and_superseded_lists_other_writers_versions(
    spark, folder, orders, batches
):
    Replica(folder).start_from(orders)
    scratch_before = shared_folder(spark).names()
    for batch_df in [*batches, *batches[:3]]:
        reopened = Replica(folder, max_deltas=2, rewrite_share=0)
        reopened.apply(batch_df)
        reopened.compact_if_due()
    assert shared_folder(spark).names() == scratch_before

    # Versions 1, 4, 7, 10 and 13 are full snapshots. The latest nine versions are retained,
    # along with the base snapshot that the oldest of them depends on.
    assert Replica(folder).superseded() == [
        (folder / name).path for name in folder.names()[:3]
    ]
