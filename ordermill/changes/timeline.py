"""Build order history from the change feed and classify the effect of each change.

The feed contains only after images. Each order's changes are sorted by ``change_id``, following its
row in the initial snapshot. The feed may be arbitrarily skewed towards a single order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill.changes.merge import is_delete
from ordermill.functions.numbers import total
from ordermill.operators.ordered import with_preceding_aggregate
from ordermill.schema import ORDER_COLUMNS, TRACKED_COLUMNS
from ordermill.sources.storage import materialize


def order_timeline(
    orders: DataFrame, changes: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per order version (SCD Type 2), so point-in-time queries need only a filter, not a merge.

    A version is valid from the change that created it until the order's next change, which may be a delete.
    ``change_id`` and ``valid_from`` are null for rows from ``orders``; ``valid_to`` is null for current versions.
    """
    versions = _build_order_versions(orders, changes, tracked_cols)
    newest_first = versions.withColumns(
        {name: bitwise_not(name) for name in ("in_feed", "position")}
    )
    start = struct("change_id", "changed_at")
    with_next = with_preceding_aggregate(
        newest_first, "next", F.min, start, ["in_feed", "position"], ["order_id"]
    )
    return with_next.filter(~is_delete()).select(
        "order_id",
        "change_id",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        *tracked_cols,
    )


def summarize_change_effects(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count distinct changes and sum their net amount, grouped by effect and status transition.

    A consistent feed yields only 'placed', 'updated' and 'deleted'. 'insert_of_existing',
    'update_of_unknown' and 'delete_of_absent' indicate changes lost upstream, 'returned'
    indicates an order that reappeared after a delete, and 'no_effect' indicates a no-op write.
    """
    value_cols = ORDER_COLUMNS[1:]
    changed_orders = orders.join(
        changes.select("order_id").distinct(), "order_id", "left_semi"
    )
    versions = _build_order_versions(
        materialize(changed_orders, "touched-orders"), changes, value_cols
    )
    images = versions.withColumn("row", when(~is_delete(), struct(*value_cols))).drop(
        *value_cols
    )
    version = struct("in_feed", "position", "row")
    with_previous = with_preceding_aggregate(
        images, "previous", F.max, version, ["in_feed", "position"], ["order_id"]
    )

    before = col("previous.row")
    after = col("row")
    statuses = before["order_status"].alias("from_status"), after["order_status"].alias(
        "to_status"
    )
    net_amount = zeroifnull(after["order_amount"]) - zeroifnull(before["order_amount"])
    return (
        with_previous.filter(col("in_feed") == 1)
        .groupBy(
            _classify_effect(before, after, seen_before=isnotnull("previous")).alias(
                "effect"
            ),
            *statuses,
        )
        .agg(count("*").alias("changes"), total(net_amount).alias("amount_change"))
    )


def _classify_effect(before: Column, after: Column, seen_before: Column) -> Column:
    is_insert = col("op") == "insert"
    return (
        when(
            after.isNull(),
            when(before.isNull(), "delete_of_absent").otherwise("deleted"),
        )
        .when(before == after, "no_effect")
        .when(
            before.isNotNull(),
            when(is_insert, "insert_of_existing").otherwise("updated"),
        )
        .when(seen_before, "returned")
        .when(is_insert, "placed")
        .otherwise("update_of_unknown")
    )


def _build_order_versions(
    orders: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``orders`` with the deduplicated changes, adding ``in_feed`` and ``position`` as sort keys."""
    snapshot = orders.select(
        "order_id", *columns, lit("insert").alias("op"), lit(0).alias("in_feed")
    )
    deduplicated = changes.select(
        "order_id", *columns, "op", "change_id", "changed_at"
    ).distinct()
    feed_rows = materialize(deduplicated, "distinct-changes").withColumn(
        "in_feed", lit(1)
    )
    return snapshot.unionByName(feed_rows, allowMissingColumns=True).withColumn(
        "position", zeroifnull("change_id")
    )
