"""Output root maintenance: retention, compaction and order erasure.

Destructive operations only work on a root created by this run (see :class:`OwnedFolder`). For any other
root, :func:`expired_runs` lists the runs that can be deleted and :func:`copy_excluding_orders` writes a filtered copy.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.types import StructType

from ordermill.functions.numbers import total
from ordermill.operators.upsert import without_keys
from ordermill.session import map_concurrently
from ordermill.snapshots import control
from ordermill.snapshots.rewrite import Entry
from ordermill.snapshots.root import (
    MANIFEST,
    UNPARTITIONABLE_STATUS_FIELD,
    Partition,
    SnapshotRoot,
    status_partition_value,
    partition_filter,
    partition_folders,
)
from ordermill.sources.storage import PARQUET_OPTIONS, Folder, OwnedFolder, materialize

RETAINED_RUNS = 2
TARGET_FILE_BYTES = 128 * 2**20


def expired_runs(
    stored_runs: Iterable[str],
    finished_runs: Sequence[str],
    retain_count: int = RETAINED_RUNS,
) -> list[str]:
    """Return all stored runs except the latest ``retain_count`` finished runs and any that may still be in progress."""
    if retain_count < 1:
        raise ValueError("At least one finished run must be kept")
    retained = sorted(finished_runs)[-retain_count:]
    return [
        run
        for run in stored_runs
        if retained and run < retained[-1] and run not in retained
    ]


def apply_retention(
    root: SnapshotRoot,
    finished_runs: Sequence[str],
    retain_count: int = RETAINED_RUNS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Delete expired runs, compact the remaining finished runs, and report on each non-empty run."""
    folder = _prepare_owned_folder(root)
    counts_before = materialize(
        root.read().groupBy("run").agg(count("*").alias("rows_before")), "retention"
    )
    expired = expired_runs(root.runs(), finished_runs, retain_count)
    for run, run_dir in partition_folders(folder, "run").items():
        if run in expired:
            (folder / run_dir).remove()
    compact(root, finished_runs, target_file_bytes)
    action = when(col("run").isin(expired), "deleted").otherwise("kept")
    return _with_totals_after(
        counts_before.select("run", action.alias("action"), "rows_before"),
        root,
        ["run"],
    )


def compact(
    root: SnapshotRoot, runs: Sequence[str], target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the partitions of ``runs`` that have at least twice the target file count for their size.

    Each task concatenates a few files from one partition, so no shuffle or sort is needed.
    """
    folder = _prepare_owned_folder(root)
    partitions = _list_partitions(folder)
    file_fields = [field for field in root.schema if field.name != "order_status"]

    def stage_if_fragmented(partition: Partition) -> bool:
        run_dir, status_dir = partitions[partition]
        file_count, total_bytes = (folder / run_dir / status_dir).usage()
        target_file_count = max(math.ceil(total_bytes / target_file_bytes), 1)
        if file_count < 2 * target_file_count:
            return False
        file_schema = StructType(
            [*file_fields, UNPARTITIONABLE_STATUS_FIELD]
            if partition[1] is None
            else file_fields
        )
        df = (
            folder.spark.read.schema(file_schema)
            .parquet((folder / run_dir / status_dir).path)
            .coalesce(target_file_count)
        )
        df.write.options(**PARQUET_OPTIONS).parquet(
            (root.rewrite.staged / run_dir / status_dir).path
        )
        return True

    candidates = [(run, status) for run, status in partitions if run in runs]
    staged = compress(
        candidates, map_concurrently(folder.spark, stage_if_fragmented, candidates)
    )
    root.rewrite.commit([partitions[partition] for partition in staged])


def erase_orders(root: SnapshotRoot, order_ids: DataFrame) -> DataFrame:
    """Delete the given orders from every run and report on each partition. Only affected partitions are rewritten.

    The manifests' control totals are updated in the same commit, so finished runs can still be verified.
    """
    folder = _prepare_owned_folder(root)
    keys_to_erase = materialize(
        order_ids.select("order_id", lit(True).alias("doomed")).distinct(),
        "erased-keys",
    )
    counts = (
        root.read()
        .join(keys_to_erase, "order_id", "left")
        .groupBy("run", "order_status")
        .agg(count("*").alias("rows_before"), count("doomed").alias("rows_erased"))
    )
    counts_before = materialize(counts, "erasure")
    if affected := {
        tuple(row)
        for row in counts_before.filter("rows_erased > 0")
        .select("run", status_partition_value())
        .collect()
    }:
        remaining = without_keys(
            root.read().filter(partition_filter(affected)), keys_to_erase, "order_id"
        )
        staged_root = SnapshotRoot.from_table(remaining, root.rewrite.staged)
        live_partitions = _list_partitions(folder)
        updated_snapshots = (
            root.read()
            .filter(~partition_filter(affected))
            .unionByName(staged_root.read())
        )
        manifests = _stage_manifests(
            root, updated_snapshots, {run for run, _ in affected}
        )
        root.rewrite.commit(
            [*(live_partitions[partition] for partition in affected), *manifests]
        )
    return _with_totals_after(counts_before, root, ["run", "order_status"])


def copy_excluding_orders(
    root: SnapshotRoot, order_ids: DataFrame, target: Folder
) -> SnapshotRoot:
    """Copy the root to ``target``, excluding the given orders.

    The manifests keep the original extract metadata, but their control totals are recomputed for the copy.
    """
    target_root = SnapshotRoot.from_table(
        without_keys(root.read(), order_ids, "order_id"), target
    )
    for run in root.runs():
        if manifest := root.manifest(run):
            if not target_root.run_folder(run).exists():
                target.create(f"run={run}")
            if control.MANIFEST_ENTRY in manifest:
                manifest[control.MANIFEST_ENTRY] = control.collect_control_totals(
                    target_root.read_run(run)
                )
            target_root.finish_run(**manifest)
    return target_root


def _stage_manifests(
    root: SnapshotRoot, remaining: DataFrame, runs: Iterable[str]
) -> list[Entry]:
    """Stage manifests for ``runs`` with control totals recomputed from ``remaining``, skipping runs without totals."""
    run_dirs = partition_folders(root.folder, "run")
    staged = []
    for run in runs:
        manifest = (root.folder / run_dirs[run]).read_note(MANIFEST) or {}
        if control.MANIFEST_ENTRY in manifest:
            manifest[control.MANIFEST_ENTRY] = control.collect_control_totals(
                remaining.filter(col("run") == run)
            )
            (root.rewrite.staged / run_dirs[run]).write_note(MANIFEST, manifest)
            staged.append((run_dirs[run], MANIFEST))
    return staged


def _prepare_owned_folder(root: SnapshotRoot) -> OwnedFolder:
    """Check that this run owns the root, finish any pending rewrite, and return the root's folder."""
    if not isinstance(root.folder, OwnedFolder):
        raise PermissionError(
            f"{root.folder.path} was not created by this run, so nothing in it will be deleted"
        )
    root.rewrite.finish()
    return root.folder


def _list_partitions(folder: Folder) -> dict[Partition, Entry]:
    """Map each partition to its run and status folder names."""
    return {
        (run, status): (run_dir, status_dir)
        for run, run_dir in partition_folders(folder, "run").items()
        for status, status_dir in partition_folders(
            folder / run_dir, "order_status"
        ).items()
    }


def _with_totals_after(
    counts_before: DataFrame, root: SnapshotRoot, keys: Sequence[str]
) -> DataFrame:
    """Add the root's current row count and revenue, grouped by ``keys``, to ``counts_before``."""
    passthrough_aggs = [
        F.max(name).alias(name) for name in counts_before.columns if name not in keys
    ]
    totals_after = (
        root.read()
        .groupBy(*keys)
        .agg(count("*").alias("rows"), F.sum("order_amount").alias("revenue"))
    )
    return (
        counts_before.unionByName(totals_after, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *passthrough_aggs,
            zeroifnull(F.sum("rows")).alias("rows_after"),
            total("revenue").alias("revenue_after"),
        )
    )
