"""Helpers for applying NumPy functions to bounded chunks of a DataFrame and materializing the results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import to_arrow_lists, run_offsets, slice_by_weight
from ordermill.session import preferring
from ordermill.sources.storage import Folder, OwnedFolder, passing_work, work_folder

Columns = Mapping[str, Any]

TEXT_BATCH_BYTES = 4 * 2**20

# Rows can be megabytes in size, so the writer must check its buffer size after every row.
_BULK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_BULK_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of a batch are held while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * TEXT_BATCH_BYTES),
}


def map_batches(
    rows: DataFrame, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each Arrow batch. It must return the columns in the DDL ``schema``."""
    return _map_parts(rows, lambda batch: [slice(None)], work, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.Table], Columns],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but with about ``batch_bytes`` of whole texts per call, as non-null UTF-8 bytes."""

    def split_batch(batch: pa.RecordBatch) -> list[slice]:
        return slice_by_weight(pc.binary_length(batch["text"]).to_numpy(), batch_bytes)

    return _map_parts(rows.withColumn("text", text_bytes()), split_batch, work, schema)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group. The caller must choose keys that bound the group size."""
    arrow_schema = _parse_arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(work(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group of ``left`` and the matching, possibly empty, group of ``right``."""
    arrow_schema = _parse_arrow_schema(schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: (
            pa.table(work(lhs, rhs), arrow_schema)
            if len(lhs)
            else arrow_schema.empty_table()
        ),
        schema,
    )


def group_runs_by_key(
    key_name: str, keys: np.ndarray, /, **columns: np.ndarray
) -> Columns:
    """Return one row per run of equal ``keys``, with the key in ``key_name`` and each column's values as an array."""
    offsets = run_offsets(keys)
    return {
        key_name: keys[offsets[:-1]],
        **{name: to_arrow_lists(values, offsets) for name, values in columns.items()},
    }


def store_bulk(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write a corpus-sized table and read it back. Upstream shuffle files are cleaned up immediately."""
    with preferring(rows.sparkSession, _BULK_SPARK_CONF):
        rows.write.options(**_BULK_WRITE_OPTIONS).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_bulk(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared work folder with :func:`store_bulk`, keeping them until the application ends."""
    return store_bulk(rows, work_folder(rows.sparkSession, label) / "rows")


def append_bulk(rows: DataFrame, folder: OwnedFolder, *partition_by: str) -> None:
    """Append rows to a table using the same write settings as :func:`store_bulk`."""
    with preferring(rows.sparkSession, _BULK_SPARK_CONF):
        rows.write.options(**_BULK_WRITE_OPTIONS).parquet(
            folder.path, "append", list(partition_by)
        )


class StagingTable:
    """A staging table with numbered partitions, each deleted as soon as it has been consumed."""

    def __init__(self, folder: OwnedFolder, schema: str):
        self._folder = folder
        self._schema = f"{schema}, part int"

    def add(self, rows: DataFrame, partition_col: Column) -> None:
        """Append rows, partitioned by ``partition_col``."""
        append_bulk(rows.withColumn("part", partition_col), self._folder, "part")

    def rows(self) -> DataFrame:
        """Read the currently staged rows, including the ``part`` column."""
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)

    @contextmanager
    def taken(self, partition_id: int) -> Iterator[DataFrame]:
        """Yield a partition's rows, then delete it. Derived results must be materialized before the block exits."""
        yield self.rows().where(col("part") == partition_id).drop("part")
        (self._folder / f"part={partition_id}").remove()


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the small result of ``compute`` and delete the large intermediate tables it wrote."""
    folder = work_folder(spark, label)
    with passing_work(spark):
        return store_bulk(compute(), folder / "rows")


def compute_group_count(total_size: int | None, group_size: int) -> int:
    """Return the number of groups (at least one) needed to keep their mean size within ``group_size``."""
    return max(1, -(-(total_size or 0) // group_size))


def _map_parts(
    rows: DataFrame,
    split_fn: Callable[[pa.RecordBatch], list[slice]],
    work: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    arrow_schema = _parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_fn(batch):
                yield from pa.table(
                    work(pa.table(batch[row_slice])), arrow_schema
                ).to_batches()
        # Python workers are reused and would otherwise hold their peak memory through stages that do not need it.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(process_partition, schema)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
