"""Refresh a snapshot incrementally from a high-water mark instead of running a full extract."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from ordermill.functions.numbers import total
from ordermill.functions.times import to_micros
from ordermill.operators.upsert import upsert
from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.snapshots.compare import row_hash, join_snapshots
from ordermill.sources.storage import materialize
from ordermill.sources.versioned import VersionedTable

LOOK_BACK = timedelta(days=7)
CANDIDATE_LOOK_BACK_DAYS = (0, 1, 7, 30, 90, 365)

_HIGH_WATER_MARK_KEY = "mark_micros"


def high_water_mark(orders: DataFrame) -> int | None:
    """Return the latest ``created_at`` in microseconds since the epoch, or None if there are no orders."""
    return orders.agg(unix_micros(F.max("created_at"))).first()[0]


def refresh(
    source: DataFrame,
    base: DataFrame,
    target: VersionedTable,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Upsert the source's recent orders into ``target``, which is initialized from ``base``.

    Recent means created after the high-water mark minus ``look_back``. The filter is pushed down to
    the source, which is read only once and can therefore be a live database. Deletes and updates to
    older orders are not captured. The new high-water mark is computed from the written rows and
    committed with them, so it never advances past the stored data.
    """
    if target.exists():
        base = target.read()
        watermark = target.latest().facts[_HIGH_WATER_MARK_KEY]
    else:
        watermark = high_water_mark(base)
    recent_orders = source.filter(
        _is_recent(col("created_at"), watermark, look_back)
    ).select(*ORDER_COLUMNS)
    staged_version = target.write(
        upsert(
            base.select(*ORDER_COLUMNS),
            materialize(recent_orders, "recent-orders"),
            "order_id",
        )
    )
    return target.read(
        target.commit(
            staged_version,
            **{_HIGH_WATER_MARK_KEY: high_water_mark(target.read(staged_version))}
        )
    )


def look_back_tradeoff(
    source: DataFrame,
    base: DataFrame,
    candidate_days: Sequence[int] = CANDIDATE_LOOK_BACK_DAYS,
) -> DataFrame:
    """For each look-back window, count the rows :func:`refresh` would read and the changes it would miss.

    ``amount_error`` is the refreshed table's total amount minus the source's. Deletes are missed
    regardless of the look-back. All candidates are evaluated in one pass, comparing rows by hash.
    """
    watermark = high_water_mark(base)
    old, new = col("old"), col("new")
    compare_columns = (
        "order_id",
        "created_at",
        "order_amount",
        row_hash(ORDER_SCHEMA).alias("hash"),
    )
    joined = join_snapshots(
        base.select(*compare_columns), source.select(*compare_columns)
    ).select(
        new["created_at"].alias("created_at"),
        old.isNotNull().alias("in_base"),
        new.isNotNull().alias("in_source"),
        (~old.eqNullSafe(new)).alias("differs"),
        (zeroifnull(old["order_amount"]) - zeroifnull(new["order_amount"])).alias(
            "excess"
        ),
    )

    def build_metrics(days: int) -> Column:
        in_base = col("in_base")
        in_source = col("in_source")
        is_extracted = in_source & _is_recent(
            col("created_at"), watermark, timedelta(days=days)
        )
        is_missed = ~is_extracted & col("differs")
        return struct(
            lit(days).alias("look_back_days"),
            count_if(is_extracted).alias("rows_read"),
            count_if(is_missed & ~in_base).alias("missed_new"),
            count_if(is_missed & in_base & in_source).alias("missed_changes"),
            count_if(~in_source).alias("missed_deletions"),
            total(when(is_missed, col("excess"))).alias("amount_error"),
        )

    return joined.agg(
        array(*map(build_metrics, candidate_days)).alias("outcomes")
    ).select(inline("outcomes"))


def _is_recent(
    created_at: Column, watermark: int | None, look_back: timedelta
) -> Column:
    """Check whether ``created_at`` is after ``watermark`` minus ``look_back``. Always true if ``watermark`` is None."""
    return (
        lit(True)
        if watermark is None
        else created_at > timestamp_micros(lit(watermark - to_micros(look_back)))
    )
