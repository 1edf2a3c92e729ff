"""Change visibility and polling losses when commit order differs from change id order.

A long-running transaction commits low ids after other transactions have committed higher ones. ``commits`` has
one row per committed change: ``change_id``, ``transaction_id`` and ``committed_at``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from ordermill.functions.numbers import ceil_div
from ordermill.functions.times import MICROS_PER_SECOND
from ordermill.operators.skew import Lookup

POLL_MINUTES = (1, 15, 60, 24 * 60)


def filter_committed_before(
    changes: DataFrame, commits: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the changes committed before ``cutoff``. Each transaction is included in full or not at all."""
    committed_ids = commits.filter(col("committed_at") < cutoff).select("change_id")
    return Lookup(committed_ids, ["change_id"]).join(changes, "left_semi")


def compute_polling_losses(
    commits: DataFrame, poll_minutes: Sequence[int] = POLL_MINUTES
) -> DataFrame:
    """For each polling interval, count the changes permanently missed by reading only ids above the high-water mark.

    ``look_back_ids`` is how far below the high-water mark each poll must start to avoid missing any changes.
    """
    commit_us = unix_micros("committed_at")
    first_polls = (
        struct(
            lit(minutes).alias("poll_minutes"),
            ceil_div(commit_us, minutes * 60 * MICROS_PER_SECOND).alias("poll"),
        )
        for minutes in poll_minutes
    )
    polled = commits.select("change_id", "transaction_id", inline(array(*first_polls)))
    # The window runs over one row per poll, regardless of the number of changes.
    prior_polls = (
        Window.partitionBy("poll_minutes")
        .orderBy("poll")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = polled.groupBy("poll_minutes", "poll").agg(
        F.max(F.max("change_id")).over(prior_polls).alias("mark")
    )
    is_lost = col("change_id") <= col("mark")
    return (
        Lookup(watermarks, ["poll_minutes", "poll"])
        .join(polled)
        .groupBy("poll_minutes")
        .agg(
            count("*").alias("changes"),
            count_if(is_lost).alias("lost_changes"),
            count_distinct(when(is_lost, col("transaction_id"))).alias(
                "affected_transactions"
            ),
            greatest(F.max(col("mark") - col("change_id") + 1), lit(0)).alias(
                "look_back_ids"
            ),
        )
        .orderBy("poll_minutes")
    )
