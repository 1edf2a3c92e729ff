"""Data skew detection and skew-aware joins."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from ordermill.sources.storage import materialize_with_metrics

# Maximum size of a broadcast hash table in executor memory.
BROADCAST_LIMIT_BYTES = 64 * 2**20

_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 2**15
_SAMPLES_PER_SPLIT = 32
_BYTES_PER_ENTRY = 64
_BYTES_PER_VALUE = 16


def group_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the group key. Collisions can affect partition balance but not correctness."""
    return xxhash64(lit(0), *columns)


def compute_skew_boundaries(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> list[tuple]:
    """Return sorted ``(group hash, *order values)`` boundaries that divide large groups into task-sized splits.

    A split is about a quarter of an average shuffle partition, and smaller groups are left whole.
    Boundaries come from a bounded sample, with at most about one per split. Pass ``row_count``, if
    known, to avoid an extra scan.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(num_partitions * _SPLITS_PER_PARTITION, _MAX_SPLITS)
    fraction = min(
        1.0,
        num_splits
        * _SAMPLES_PER_SPLIT
        / max(rows.count() if row_count is None else row_count, 1),
    )
    sample_df = rows.select(*group, *order_by).sample(fraction, seed=0)
    row_number = F.row_number().over(
        Window.partitionBy("_group").orderBy("_group", *order_by)
    )
    ranked_df = sample_df.select(
        group_hash(group).alias("_group"), *order_by
    ).withColumn("_place", row_number)
    boundaries_df = ranked_df.filter(col("_place") % _SAMPLES_PER_SPLIT == 0).drop(
        "_place"
    )
    return sorted({tuple(bound) for bound in boundaries_df.collect()})


class Lookup:
    """A lookup table with one row per key, for joins against data with heavily skewed join keys.

    The table is materialized once and broadcast if its estimated size is within the limit. Otherwise only
    the entries for hot keys are broadcast, and the remaining keys use a balanced sort-merge join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        entry_fields = [*(table.schema[key] for key in keys), *table.schema]
        entry_bytes = sum(
            map(_estimate_value_bytes, entry_fields), lit(_BYTES_PER_ENTRY).cast("long")
        )
        self.table, (self.size_bytes,) = materialize_with_metrics(
            table, "lookup", coalesce(F.sum(entry_bytes), lit(0))
        )

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        on: Sequence[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table (inner, left, semi or anti) with null-safe equality on ``on``.

        If ``rows`` is expensive to compute, pass a materialized table with the same hot keys as ``like``.
        """
        on = on or self.keys
        if self.size_bytes <= BROADCAST_LIMIT_BYTES:
            return self._join(rows, broadcast(self.table), on, how)
        hot_key_hashes = [
            bound[0]
            for bound in compute_skew_boundaries(rows if like is None else like, on)
        ]
        # Force a sort-merge join: Spark estimates from the compressed size and might still broadcast.
        sort_merge_df = self.table.hint("merge")
        if not hot_key_hashes:
            return self._join(rows, sort_merge_df, on, how)
        is_hot_key = group_hash(on).isin(hot_key_hashes)
        hot_lookup_df = broadcast(
            self.table.filter(group_hash(self.keys).isin(hot_key_hashes))
        )
        return self._join(rows.filter(is_hot_key), hot_lookup_df, on, how).unionByName(
            self._join(rows.filter(~is_hot_key), sort_merge_df, on, how)
        )

    def _join(
        self, rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in self.keys}
        conditions = (
            col(left).eqNullSafe(col(aliases[right]))
            for left, right in zip(on, self.keys, strict=True)
        )
        joined_df = rows.join(
            lookup_df.withColumnsRenamed(aliases),
            reduce(operator.and_, conditions),
            how,
        )
        return joined_df.drop(*aliases.values())


def _estimate_value_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of a value in bytes, erring on the high side."""
    if isinstance(field.dataType, StringType | BinaryType):
        return zeroifnull(octet_length(field.name)) + _BYTES_PER_VALUE
    if isinstance(field.dataType, AtomicType):
        return lit(_BYTES_PER_VALUE)
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return (zeroifnull(array_size(field.name)).cast("long") + 1) * _BYTES_PER_VALUE
    raise TypeError(f"Cannot measure the nested column {field.name}")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row. Unlike a window, this never shuffles a large group to one task."""
    return Lookup(rows.groupBy(*keys).agg(*aggregates), keys).join(rows)
