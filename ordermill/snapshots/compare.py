"""Diff and reconcile two versions of the orders table, such as the live table and its latest snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from ordermill.operators.upsert import BROADCAST_KEYS
from ordermill.sources.storage import materialize_with_metrics

_LOSSLESS_JSON = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def join_snapshots(base: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join on ``order_id``, with the other columns in ``old`` and ``new`` structs (null if absent)."""
    row = struct(*current.drop("order_id").columns)
    old = base.select("order_id", row.alias("old"))
    new = current.select("order_id", row.alias("new"))
    return old.join(new, "order_id", "full")


def diff(base: DataFrame, current: DataFrame) -> DataFrame:
    """Return added, removed and changed orders, with the changed columns and the change in amount.

    The initial join uses only keys, amounts and SHA-256 row hashes. Full rows are fetched only where hashes differ.
    """
    value_columns = current.drop("order_id").columns
    old, new = col("old"), col("new")
    digest = unhex(sha2(to_json(struct(*value_columns), _LOSSLESS_JSON), 256)).alias(
        "digest"
    )
    digests = join_snapshots(
        *(table.select("order_id", "order_amount", digest) for table in (base, current))
    )
    in_both = old.isNotNull() & new.isNotNull()
    mismatches, (candidate_count,) = materialize_with_metrics(
        digests.filter(~old.eqNullSafe(new)), "differences", count_if(in_both)
    )

    keys = mismatches.filter(in_both).select("order_id")
    keys = broadcast(keys) if candidate_count <= BROADCAST_KEYS else keys
    # Recheck hash mismatches by value: equal values such as 0.0 and -0.0 can serialize differently.
    candidates = join_snapshots(
        *(table.join(keys, "order_id", "left_semi") for table in (base, current))
    )
    changed_columns = array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in value_columns))
    )

    def format_diff(joined: DataFrame, columns: Column) -> DataFrame:
        return joined.select(
            "order_id",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            columns.cast("array<string>").alias("changed_columns"),
            (zeroifnull(new["order_amount"]) - zeroifnull(old["order_amount"])).alias(
                "amount_change"
            ),
        )

    return format_diff(mismatches.filter(~in_both), array()).union(
        format_diff(candidates.filter(~old.eqNullSafe(new)), changed_columns)
    )


def reconcile(
    base: DataFrame, current: DataFrame, group_column: str = "order_date"
) -> DataFrame:
    """Return both tables' row counts and whether their checksums match, grouped by ``group_column``.

    Each checksum is a sum of 64-bit row hashes, so only one row per group and task is shuffled. This
    makes it a cheap first pass, after which only the mismatched groups need :func:`diff`.
    """
    hash_expr = row_hash(current.schema).cast("decimal(20,0)").alias("hash")
    in_base = col("in_base")
    combined = base.select(
        group_column, hash_expr, lit(True).alias("in_base")
    ).unionByName(current.select(group_column, hash_expr, lit(False).alias("in_base")))
    base_checksum, current_checksum = (
        F.sum(when(side, col("hash"))) for side in (in_base, ~in_base)
    )
    return combined.groupBy(group_column).agg(
        count_if(in_base).alias("base_rows"),
        count_if(~in_base).alias("current_rows"),
        base_checksum.eqNullSafe(current_checksum).alias("identical"),
    )


def row_hash(schema: StructType) -> Column:
    """Hash all columns of a row. Spark's hash skips nulls, so per-column null indicators are hashed too."""
    values = (
        to_json(field.name) if isinstance(field.dataType, ArrayType) else field.name
        for field in schema
    )
    return xxhash64(*values, *map(isnull, schema.names))
