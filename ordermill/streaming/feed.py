"""Streaming jobs that consume the change data capture (CDC) feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from ordermill.changes.merge import is_delete
from ordermill.changes.replica import MAX_DELTAS, Replica
from ordermill.changes.totals import status_totals
from ordermill.functions.numbers import total
from ordermill.functions.times import to_micros, micros_between
from ordermill.schema import CHANGE_SCHEMA, LOST_STATUSES, REVENUE_STATUSES
from ordermill.sources.storage import Folder, empty_dataframe
from ordermill.streaming.job import StreamJob
from ordermill.streaming.repeats import deduplicate_by_key
from ordermill.streaming.summary import StoredSummary

SHIPPING_DEADLINE = timedelta(hours=72)


class OrdersReplica(StreamJob):
    """Maintains a replica of the orders table. ``opening`` is the initial snapshot, before any changes."""

    input_schema = CHANGE_SCHEMA

    def __init__(
        self, folder: Folder, opening: DataFrame, max_deltas: int = MAX_DELTAS
    ):
        super().__init__(folder)
        self._replica = Replica(folder / "orders", max_deltas)
        self._replica.start_from(opening)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def apply_changes(changes: DataFrame, _batch_id: int) -> None:
            self._replica.apply(changes)
            self._replica.compact_if_due()

        return stream.writeStream.foreachBatch(apply_changes)

    def read(self) -> DataFrame:
        return self._replica.read()


class StatusRevenue(StreamJob):
    """Maintains order count and revenue per status across inserts, status or amount updates, and deletes."""

    input_schema = CHANGE_SCHEMA

    def __init__(self, folder: Folder, opening: DataFrame):
        super().__init__(folder)
        self._totals = status_totals(folder)
        self._totals.start_from(opening)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Spark does not prune columns across foreachBatch, so select the required ones here.
        projected = stream.select(
            "change_id", "op", "order_id", "order_status", "order_amount"
        )
        return projected.writeStream.foreachBatch(
            lambda changes, _: self._totals.apply(changes)
        )

    def read(self) -> DataFrame:
        return self._totals.read()


class HourlyOrders(StoredSummary):
    """Aggregates new order count and revenue by UTC hour of event time, deduplicating on ``change_id``."""

    input_schema = CHANGE_SCHEMA

    def aggregate(self, stream: DataFrame) -> DataFrame:
        inserts = stream.filter(col("op") == "insert")
        projected = inserts.select(
            "change_id", "changed_at", "order_amount", "is_repeat_customer"
        )
        hour_start = window("changed_at", "1 hour")["start"].alias("hour_start")
        grouped_by_hour = deduplicate_by_key(projected, "change_id").groupBy(hour_start)
        return grouped_by_hour.agg(
            count("*").alias("orders"),
            total("order_amount").alias("revenue"),
            count_if("is_repeat_customer").alias("repeat_orders"),
        )


class ShippingDelays(StreamJob):
    """Tracks new orders that were not shipped, cancelled or deleted by their deadline.

    The state store holds three timestamps per order. Each micro-batch upserts its changed orders
    into a stored watch list or deletes them from it. The current time is the maximum event time
    seen, not the wall clock, so an order can become overdue without its own row being rewritten.
    """

    input_schema = CHANGE_SCHEMA

    def __init__(self, folder: Folder, deadline: timedelta = SHIPPING_DEADLINE):
        super().__init__(folder)
        self._deadline = deadline
        self._watch_list = Replica(folder / "watch-list")
        self._watch_list.start_from(
            _aggregate_event_times(empty_dataframe(folder.spark, CHANGE_SCHEMA))
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def update_watch_list(orders: DataFrame, batch_id: int) -> None:
            is_open = isnotnull("placed_at") & isnull("resolved_at")
            op = when(is_open | self._is_late(col("resolved_at")), "update").otherwise(
                "delete"
            )
            self._watch_list.apply(
                orders.withColumns({"change_id": lit(batch_id).cast("long"), "op": op})
            )
            self._watch_list.compact_if_due()

        return (
            _aggregate_event_times(stream)
            .writeStream.outputMode("update")
            .foreachBatch(update_watch_list)
        )

    def read(self) -> DataFrame:
        max_event_time = (
            self._watch_list.records().agg(F.max("last_changed_at")).scalar()
        )
        outcome = when(isnull("resolved_at"), "open").otherwise("resolved_late")
        late_orders = self._watch_list.read().filter(
            self._is_late(coalesce("resolved_at", max_event_time))
        )
        return late_orders.select(
            "order_id", "placed_at", "resolved_at", outcome.alias("outcome")
        )

    def _is_late(self, timestamp: Column) -> Column:
        return micros_between("placed_at", timestamp) > to_micros(self._deadline)


def _aggregate_event_times(changes: DataFrame) -> DataFrame:
    resolves_order = is_delete() | col("order_status").isin(
        *REVENUE_STATUSES, *LOST_STATUSES
    )
    return changes.groupBy("order_id").agg(
        F.min(when(col("op") == "insert", col("changed_at"))).alias("placed_at"),
        F.min(when(resolves_order, col("changed_at"))).alias("resolved_at"),
        F.max("changed_at").alias("last_changed_at"),
    )
