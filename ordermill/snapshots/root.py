"""The output root: Snappy Parquet in ``run=<stamp>/order_status=<value>/`` folders."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    octet_length,
    regexp_count,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.functions.numbers import total
from ordermill.schema import ORDER_SCHEMA, RUN_LOG_SCHEMA, STATUSES
from ordermill.snapshots.rewrite import Rewrite
from ordermill.sources.storage import PARQUET_OPTIONS, Folder, empty_dataframe

MANIFEST = "_manifest.json"
REPORTS = "_reports"

_RUN_ID = re.compile(r"[\w.+-]+", re.ASCII)
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# The file system name length limit, and the characters that are escaped to three bytes in partition folder names.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]"""

# Holds the status when it is not a valid partition value, and is null otherwise. Such rows go to the null partition.
UNPARTITIONABLE_STATUS_FIELD = StructField("unfiled_status", StringType())

# A partition, identified by (run, status).
Partition = tuple[str, str | None]


def write_by_status(orders: DataFrame, folder: Folder) -> None:
    """Overwrite ``folder`` with ``orders``, partitioned by status.

    Each task writes its own files. Repartitioning by status first would limit parallelism to six tasks.
    """
    folder.vacate()
    _append(orders, folder, "order_status")


def read_partitioned(folder: Folder, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Read status-partitioned data with the column order and types of ``schema``, even if there are no rows.

    Empty and null statuses share a partition, so both are read back as null.
    """
    df = folder.spark.read.schema(
        StructType([*schema, UNPARTITIONABLE_STATUS_FIELD])
    ).parquet(folder.path)
    run_glob = "run=*/" if "run" in schema.names else ""
    if folder.holds(f"{run_glob}order_status={_NULL_PARTITION_NAME}"):
        df = df.withColumn(
            "order_status", coalesce("order_status", UNPARTITIONABLE_STATUS_FIELD.name)
        )
    return df.select(*schema.names)


def status_partition_value() -> Column:
    """Return an order's status partition value, which is null for an empty or unpartitionable status."""
    return when(~_is_unpartitionable_status(), nullif("order_status", lit("")))


def partition_filter(partitions: Iterable[Partition]) -> Column:
    """Build a filter on the two partition columns, with one predicate per status regardless of the number of runs."""
    runs_by_status: dict[str | None, list[str]] = {}
    for run, status in partitions:
        runs_by_status.setdefault(status, []).append(run)
    predicates = (
        status_partition_value().eqNullSafe(status) & col("run").isin(runs)
        for status, runs in runs_by_status.items()
    )
    return reduce(operator.or_, predicates, lit(False))


def partition_folders(folder: Folder, column: str) -> dict[str | None, str]:
    """Map each partition value to the name of its ``column=<value>`` folder directly under ``folder``."""
    return {_parse_partition_value(name): name for name in folder.names(f"{column}=")}


class SnapshotRoot:
    """A folder that holds one snapshot per run. ``schema`` describes the extracted rows.

    After an interrupted compaction or erasure, every read sees either the old state or the new state,
    with no recovery step required.
    """

    def __init__(self, folder: Folder, schema: StructType = ORDER_SCHEMA):
        self.folder = folder
        self.schema = schema
        self.rewrite = Rewrite(folder)

    @classmethod
    def from_table(cls, snapshots: DataFrame, folder: Folder) -> SnapshotRoot:
        """Create a new root from a table of snapshots identified by its ``run`` column."""
        if folder.exists():
            raise FileExistsError(folder.path)
        _append(snapshots, folder, "run", "order_status")
        return cls(folder, snapshots.drop("run").schema)

    def runs(self) -> list[str]:
        """List the runs that have a folder, finished or not, oldest first."""
        return sorted(
            run for run in partition_folders(self.folder, "run") if run is not None
        )

    def run_folder(self, run: str) -> Folder:
        """Return a run's folder, validating the run id to prevent path traversal."""
        if not _RUN_ID.fullmatch(run):
            raise ValueError(
                f"A run id may hold only letters, digits and '_.+-', unlike {run!r}"
            )
        return self.folder / f"run={run}"

    def write_run(self, orders: DataFrame, run: str) -> None:
        """Write a run's snapshot, overwriting any previous output of the same run."""
        write_by_status(orders, self.run_folder(run))

    def finish_run(self, run: str, **facts: Any) -> None:
        """Mark a run as finished by writing a manifest to its folder."""
        manifest = {"run": run, "finished_at": datetime.now(UTC).isoformat(), **facts}
        self.run_folder(run).write_note(MANIFEST, manifest)

    def manifest(self, run: str) -> dict[str, Any] | None:
        """Return a run's manifest, or None if the run has not finished."""
        live_manifest = self.run_folder(run).read_note(MANIFEST)
        if (f"run={run}", MANIFEST) in self.rewrite.committed():
            return (self.rewrite.staged / f"run={run}").read_note(
                MANIFEST
            ) or live_manifest
        return live_manifest

    def run_log(self) -> DataFrame:
        """Build the run log from the manifests. A run without a manifest was interrupted or is still in progress."""
        manifests = ((run, self.manifest(run)) for run in self.runs())
        rows = [
            (run, manifest and datetime.fromisoformat(manifest["finished_at"]))
            for run, manifest in manifests
        ]
        return self.folder.spark.createDataFrame(rows, RUN_LOG_SCHEMA)

    def read_run(self, run: str) -> DataFrame:
        """Read one run. Other runs' files are not listed unless a committed rewrite is pending."""
        if self.rewrite.committed():
            return self.read().filter(col("run") == run).drop("run")
        return read_partitioned(self.run_folder(run), self.schema)

    def read_newest_finished(self, as_of: datetime | None = None) -> DataFrame:
        """Read the latest run finished by ``as_of`` (default: now), or return an empty DataFrame if there is none."""
        for run in reversed(self.runs()):
            manifest = self.manifest(run)
            if manifest and (
                as_of is None
                or datetime.fromisoformat(manifest["finished_at"]) <= as_of
            ):
                return self.read_run(run)
        return empty_dataframe(self.folder.spark, self.schema)

    def read(self) -> DataFrame:
        """Read all runs as one table. Filters on ``run`` and ``order_status`` prune partitions."""
        schema = StructType([*self.schema, StructField("run", StringType())])
        live_df = read_partitioned(self.folder, schema)
        if not self.rewrite.committed():
            return live_df
        stale_partitions = (
            tuple(map(_parse_partition_value, entry))
            for entry in self.rewrite.outdated()
            if MANIFEST not in entry
        )
        return live_df.filter(~partition_filter(stale_partitions)).unionByName(
            read_partitioned(self.rewrite.staged, schema)
        )


def partition_totals(snapshots: DataFrame) -> DataFrame:
    """Return the order count and revenue per run and status."""
    return snapshots.groupBy("run", "order_status").agg(
        count("*").alias("order_count"), F.sum("order_amount").alias("revenue")
    )


def run_inventory(snapshots: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return summary statistics for every run that has rows or appears in the run log."""
    partition_stats = snapshots.groupBy("run", "order_status").agg(
        count("*").alias("orders"),
        F.sum("order_amount").alias("revenue"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
    )
    return (
        partition_stats.unionByName(run_log, allowMissingColumns=True)
        .groupBy("run")
        .agg(
            bool_or(isnotnull("finished_at")).alias("finished"),
            zeroifnull(F.sum("orders")).alias("written_count"),
            count("order_status").alias("statuses"),
            total("revenue").alias("revenue"),
            F.min("min_order_id").alias("min_order_id"),
            F.max("max_order_id").alias("max_order_id"),
        )
    )


def _parse_partition_value(name: str) -> str | None:
    value = unquote(name.partition("=")[2])
    return None if value == _NULL_PARTITION_NAME else value


def _is_unpartitionable_status() -> Column:
    """Check if an unvalidated status is too long for a folder name, contains NUL, or is Spark's null partition name."""
    status = coalesce("order_status", lit(""))
    name_bytes = (
        len("order_status=")
        + octet_length(status)
        + 2 * regexp_count(status, lit(_ESCAPED_CHARS_PATTERN))
    )
    is_invalid_name = (
        (name_bytes > _MAX_NAME_BYTES)
        | status.contains("\0")
        | (status == _NULL_PARTITION_NAME)
    )
    return ~status.isin(*STATUSES) & is_invalid_name


def _append(df: DataFrame, folder: Folder, *partition_by: str) -> None:
    """Append ``df`` to ``folder`` as partitioned Parquet in a single pass."""
    status_columns = {
        UNPARTITIONABLE_STATUS_FIELD.name: when(
            _is_unpartitionable_status(), col("order_status")
        ),
        "order_status": status_partition_value(),
    }
    writer = df.withColumns(status_columns).write.options(**PARQUET_OPTIONS)
    writer.partitionBy(*partition_by).mode("append").parquet(folder.path)
