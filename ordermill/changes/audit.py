"""Audit the change feed for duplicate, late and out-of-order changes to size incremental load lookback windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if

from ordermill.functions.numbers import floor_div
from ordermill.functions.times import (
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    utc_day,
)
from ordermill.operators.ordered import with_preceding_aggregate
from ordermill.sources.storage import materialize

LATE_AFTER = timedelta(hours=1)


def audit_change_feed(
    changes: DataFrame, late_threshold: timedelta = LATE_AFTER
) -> DataFrame:
    """Return distinct, duplicate, late and out-of-order change counts and the maximum delay per UTC change date.

    A change is out of order if a newer change to the same order was received strictly earlier.
    """
    deduplicated = changes.groupBy(
        "order_id", "change_id", "changed_at", "received_at"
    ).count()
    newest_first = materialize(deduplicated, "distinct-changes").withColumn(
        "age", bitwise_not("change_id")
    )
    ranked = with_preceding_aggregate(
        newest_first, "newer_received", F.min, col("received_at"), ["age"], ["order_id"]
    )
    delay = micros_between("changed_at", "received_at")
    return ranked.groupBy(utc_day("changed_at").alias("change_date")).agg(
        count("*").alias("changes"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if(delay > to_micros(late_threshold)).alias("late"),
        floor_div(F.max(delay), MICROS_PER_SECOND).alias("max_delay_seconds"),
        count_if(col("newer_received") < col("received_at")).alias("out_of_order"),
    )
