"""Skew-resistant running aggregates, including the case where one group spans the whole table."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, struct, when, zeroifnull
from pyspark.sql.types import ArrayType

from ordermill.operators.skew import group_hash, compute_skew_boundaries


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    order_by: Sequence[str],
    group: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over the group's preceding rows (null for the first row).

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``. The ``order_by`` columns must be non-null
    integers or strings, and their combination must be unique within a group.

    Large groups are divided into range buckets, each its own window partition. An extra offset row at the
    start of each bucket holds the aggregate of all preceding buckets, so the rows are shuffled only once.
    The boundaries are literals in the query plan, so a retried task sees the same bucket.
    """
    boundaries = compute_skew_boundaries(df, group, order_by, row_count)
    sort_key = struct(group_hash(group).alias("_group"), *order_by)
    bucketed_df = with_range_bucket(df, "_piece", sort_key, boundaries).withColumn(
        output_col, value
    )
    if boundaries:
        offsets_df = (
            bucketed_df.filter(
                group_hash(group).isin(sorted({bound[0] for bound in boundaries}))
            )
            .groupBy(*group, "_piece")
            .agg(agg_func(output_col).alias(output_col))
            .withColumn(
                output_col,
                agg_func(output_col).over(_preceding_rows_window(group, ["_piece"])),
            )
        )
        # Offset rows have nulls in the order_by columns, so they sort first.
        bucketed_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
    running_df = bucketed_df.withColumn(
        output_col,
        agg_func(output_col).over(_preceding_rows_window([*group, "_piece"], order_by)),
    )
    return running_df.filter(col(order_by[0]).isNotNull()).drop("_piece")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add a consecutive global row number ordered by ``order_by``, which must be a unique key."""
    counted_df = with_preceding_aggregate(
        df, output_col, F.sum, lit(1).cast("long"), order_by, row_count=row_count
    )
    return counted_df.withColumn(output_col, zeroifnull(output_col) + start)


def with_range_bucket(
    df: DataFrame, output_col: str, sort_key: Column, boundaries: Sequence[tuple]
) -> DataFrame:
    """Add a bucket index: the number of sorted ``boundaries`` less than the struct ``sort_key``.

    Uses a binary search with one projection per step, so generated code stays small with thousands of boundaries.
    """
    df = df.withColumns({"_place": sort_key, output_col: lit(0)})
    key_type = df.schema["_place"].dataType
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 2**bit
        midpoints = [
            dict(zip(key_type.names, bound, strict=True))
            for bound in boundaries[step - 1 :: 2 * step]
        ]
        midpoint = get(
            from_json(lit(json.dumps(midpoints)), ArrayType(key_type)), output_col
        )
        df = df.withColumn(
            output_col,
            col(output_col) * 2 + when(midpoint < col("_place"), 1).otherwise(0),
        )
    return df.drop("_place")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
