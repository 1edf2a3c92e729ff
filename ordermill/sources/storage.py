"""Folders on the cluster's file system, and materialized intermediate tables that survive executor loss.

Only an :class:`OwnedFolder` can be removed, and the only way to get one is to create it. The library
therefore cannot delete a pre-existing folder.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
REPLACED_PREFIX = "_replaced-"

# Disable dictionary encoding for these columns, as the writer would build a dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "order_id",
    "order_uuid",
    "created_at",
    "delivery_lat",
    "delivery_lon",
)
PARQUET_OPTIONS = {
    "compression": "snappy",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}

_SUCCESS_MARKER = "_SUCCESS"
_work_parent: ContextVar[OwnedFolder | None] = ContextVar("work_parent", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} does not name something inside {self.path}")
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._files.exists(self._location)

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return bool(self._files.globStatus(self._location.suffix(f"/{pattern}")))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the direct children that start with ``prefix``."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count, excluding this folder's ``_SUCCESS`` marker, and the size in bytes."""
        summary = self._files.getContentSummary(self._location)
        marker_count = 1 if (self / _SUCCESS_MARKER).exists() else 0
        return summary.getFileCount() - marker_count, summary.getLength()

    def create(self, name: str) -> OwnedFolder:
        """Create an empty subfolder, failing if it already exists."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        if not self._files.mkdirs(child._location):
            raise OSError(f"Cannot create {child.path}")
        return OwnedFolder(self.spark, child.path)

    def create_unique(self, prefix: str) -> OwnedFolder:
        """Create an empty subfolder with a UUID suffix to avoid collisions with other runs."""
        return self.create(f"{prefix}-{uuid.uuid4().hex}")

    def vacate(self) -> None:
        """Clear this path for a new write by moving any existing content to a sibling folder that readers ignore."""
        if self.names():
            parent = Folder(self.spark, self._location.getParent().toString())
            self.move_to(parent / f"{REPLACED_PREFIX}{uuid.uuid4().hex}")

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a small JSON metadata file in this folder, or return None if it does not exist."""
        metadata_file = self / name
        if not metadata_file.exists():
            return None
        stream = self._files.open(metadata_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Atomically create a small JSON metadata file in this folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=2).encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this folder or file, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Cannot rename {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A folder created by this run, or a path inside one."""

    def remove(self) -> None:
        """Recursively delete this folder if it exists."""
        if not self._files.delete(self._location, True) and self.exists():
            raise OSError(f"Cannot remove {self.path}")

    def vacate(self) -> None:
        """Clear this path for a new write. Existing content was written by this run, so it is deleted."""
        self.remove()

    def remove_at_exit(self) -> None:
        """Mark this folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a temporary folder under the shared folder.

    It is deleted when the enclosing :func:`passing_work` block exits, or otherwise when the application exits.
    """
    if parent := _work_parent.get():
        return parent.create_unique(purpose)
    folder = shared_folder(spark).create_unique(f"ordermill-{purpose}")
    folder.remove_at_exit()
    return folder


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders created in this block on exit. Results must be written elsewhere before then."""
    folder = shared_folder(spark).create_unique("ordermill-passing")
    token = _work_parent.set(folder)
    try:
        yield
    finally:
        _work_parent.reset(token)
        folder.remove()


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return that table."""
    rows.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Evaluate ``rows`` once by writing it to the shared folder as Parquet and reading it back.

    The result has no lineage, survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics.
    """
    return write_table(rows, work_folder(rows.sparkSession, purpose) / "rows")


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Return the result of :func:`materialize` and the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    by_name = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in by_name.items())
        ),
        purpose,
    )
    values = observation.get
    return df, [values[name] for name in by_name]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given columns, as a placeholder for a table not yet written."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
