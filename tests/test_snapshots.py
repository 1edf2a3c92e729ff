"""Tests for the snapshot root: partition layout, overwrites, retention, erasure and incremental refresh."""

from contextlib import nullcontext
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.schema import RUN_LOG_SCHEMA, SNAPSHOT_SCHEMA
from ordermill.snapshots import compare, control, history, incremental, upkeep
from ordermill.snapshots.root import SnapshotRoot, read_partitioned, write_by_status
from ordermill.snapshots.runs import finished_runs, latest_unfinished_run, run_stamp
from ordermill.sources.storage import Folder, OwnedFolder
from ordermill.sources.tables import EXTRACT_RUNS, ORDER_SNAPSHOTS
from ordermill.sources.versioned import VersionedTable
from tests.support import (
    NOON,
    SimulatedCrash,
    assert_same_rows,
    make_dataframe,
    order,
    settings,
    stopping_at,
    collect_tuples,
)

RUN_IDS = ["r1", "r2", "r3", "r4", "r5"]
COMPLETED_RUN_IDS = ["r1", "r2", "r4"]


def list_data_files(folder: Folder, pattern: str = "**") -> set[Path]:
    return set(Path(folder.path).glob(f"{pattern}/*.parquet"))


@pytest.fixture
def snapshots(spark):
    statuses = {
        key: "pending" if key == 0 else "shipped" if key < 6 else "delivered"
        for key in range(12)
    }
    rows = [
        order(key, run=run, order_status=status)
        for run in RUN_IDS
        for key, status in statuses.items()
    ]
    return make_dataframe(spark, rows, SNAPSHOT_SCHEMA)


@pytest.fixture
def root(snapshots, folder) -> SnapshotRoot:
    return SnapshotRoot.from_table(
        snapshots.repartition(3, "order_id"), folder / "root"
    )


def test_run_stamp_uses_utc():
    assert (
        run_stamp(datetime(2026, 3, 16, 9, 5, 7, tzinfo=timezone(timedelta(hours=10))))
        == "20260315T230507Z"
    )


def test_finished_runs_cutoff_is_inclusive(spark):
    run_log = make_dataframe(
        spark, [{"run": "a", "finished_at": NOON}, {"run": "b"}], RUN_LOG_SCHEMA
    )
    assert finished_runs(run_log, NOON) == ["a"]
    assert finished_runs(run_log, NOON - timedelta(microseconds=1)) == []


def test_write_by_status_removes_stale_partitions(spark, folder):
    write_by_status(
        make_dataframe(spark, [order(1, order_status="pending"), order(2)]), folder
    )
    conflicting_conf = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.compression.codec": "gzip",
    }
    with settings(spark, conflicting_conf):
        write_by_status(make_dataframe(spark, [order(3)]), folder)
    (file,) = list_data_files(folder)
    assert file.parent.name == "order_status=delivered"
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert collect_tuples(read_partitioned(folder), "order_id") == [(3,)]


def test_invalid_partition_values_are_preserved_through_write_compaction_and_erasure(
    spark, folder
):
    # The malformed statuses are synthetic.
    statuses = [
        "long " * 200,
        "/" * 80,
        "/" * 81,
        "nul\0",
        "__HIVE_DEFAULT_PARTITION__",
        None,
        "shipped",
    ]
    orders = make_dataframe(
        spark,
        [order(key, order_status=status) for key, status in enumerate(statuses * 2)],
    )
    root = SnapshotRoot(folder)
    root.write_run(orders, "r1")
    assert_same_rows(root.read_run("r1"), orders)
    upkeep.compact(root, ["r1"])
    upkeep.erase_orders(root, make_dataframe(spark, [order(0)]))
    assert_same_rows(root.read().drop("run"), orders.filter("order_id > 0"))


def test_statuses_within_name_length_limit_are_partitioned_in_single_pass(
    spark, folder
):
    # Synthetic statuses: each ASCII character in a value at the directory name length limit, and one byte over it.
    escape = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    )
    within_limit = [
        "x" * 200,
        *(chr(code) + "x" * (242 - len(escape(chr(code)))) for code in range(1, 128)),
    ]
    orders = make_dataframe(
        spark,
        [
            order(0, order_status=status + suffix)
            for status in within_limit[1:]
            for suffix in ("", "x")
        ],
    )
    orders = orders.union(
        make_dataframe(spark, [order(0, order_status=within_limit[0])])
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    write_by_status(orders.coalesce(1).mapInArrow(count_rows, orders.schema), folder)
    assert rows_read.value == orders.count()
    assert {
        status
        for (status,) in collect_tuples(spark.read.parquet(folder.path), "order_status")
    } == {*within_limit, None}
    assert_same_rows(read_partitioned(folder), orders)


@pytest.mark.parametrize("run", ["", "../other", "a/b", "*"])
def test_write_run_rejects_unsafe_run_id(spark, folder, run):
    with pytest.raises(ValueError):
        SnapshotRoot(folder).write_run(make_dataframe(spark, [order(1)]), run)


def test_run_log_is_built_from_manifests(root):
    for run in COMPLETED_RUN_IDS:
        root.finish_run(run)
    assert finished_runs(root.run_log(), datetime.now(UTC)) == COMPLETED_RUN_IDS
    assert latest_unfinished_run(root.run_log()) == "r5"


@pytest.mark.parametrize(
    ("finished", "expired"),
    [
        ([], []),
        (["r3"], ["r1", "r2"]),
        (COMPLETED_RUN_IDS, ["r1", "r3"]),
        (["r2", "r8", "r9"], RUN_IDS),
    ],
)
def test_expired_runs_follow_retention_policy(finished, expired):
    assert upkeep.expired_runs(RUN_IDS, finished) == expired


def test_retention_compacts_finished_runs_and_skips_in_progress_run(root, snapshots):
    in_progress_files = list_data_files(root.folder, "run=r5/*")
    upkeep.apply_retention(root, COMPLETED_RUN_IDS)
    assert root.runs() == ["r2", "r4", "r5"]
    assert len(list_data_files(root.folder, "run=r2/*")) == 3 < len(in_progress_files)
    assert list_data_files(root.folder, "run=r5/*") == in_progress_files
    assert_same_rows(root.read(), snapshots.filter("run IN ('r2', 'r4', 'r5')"))

    files = list_data_files(root.folder)
    assert set(
        collect_tuples(upkeep.apply_retention(root, COMPLETED_RUN_IDS), "action")
    ) == {("kept",)}
    assert list_data_files(root.folder) == files


def test_erasure_purges_rows_and_rewrites_only_affected_partitions(
    spark, root, snapshots
):
    unaffected_files = list_data_files(root.folder, "*/order_status=delivered")
    orders_to_erase = make_dataframe(spark, map(order, [0, 1, 1, 99]))
    upkeep.erase_orders(root, orders_to_erase)
    stored_ids = [
        key
        for file in list_data_files(root.folder)
        for key in pq.ParquetFile(file).read()["order_id"].to_pylist()
    ]
    assert sorted(stored_ids) == sorted([*range(2, 12)] * len(RUN_IDS))
    assert not list(Path(root.folder.path).glob("*/order_status=pending"))
    assert list_data_files(root.folder, "*/order_status=delivered") == unaffected_files
    assert_same_rows(root.read(), snapshots.filter("order_id > 1"))
    assert set(
        collect_tuples(upkeep.erase_orders(root, orders_to_erase), "rows_erased")
    ) == {(0,)}


@pytest.mark.parametrize(
    ("step", "call"),
    [("write_note", 1), ("move_to", 1), ("move_to", 3), ("move_to", 4)],
)
def test_interrupted_compaction_loses_no_data(spark, root, snapshots, step, call):
    with stopping_at(OwnedFolder, step, call), pytest.raises(SimulatedCrash):
        upkeep.compact(root, RUN_IDS)
    reopened = SnapshotRoot(Folder(spark, root.folder.path))
    assert_same_rows(reopened.read(), snapshots)
    assert reopened.read_run("r1").count() == 12
    reopened.rewrite.finish()
    assert_same_rows(root.read(), snapshots)
    upkeep.compact(root, RUN_IDS)
    assert_same_rows(root.read(), snapshots)
    assert len(list_data_files(root.folder, "run=*/*")) == 3 * len(RUN_IDS)


@pytest.mark.parametrize("rename", range(1, 10))
def test_erasure_is_atomic_at_every_crash_point(spark, folder, rename):
    orders = make_dataframe(
        spark,
        [
            order(0, order_status="pending"),
            order(1),
            order(2),
            order(3, order_status="shipped"),
        ],
    )
    root = SnapshotRoot(folder)
    root.write_run(orders, "r1")
    root.finish_run("r1", control_totals=control.collect_control_totals(orders))
    # There are eight renames in total; the first two put the new manifest and the journal in place.
    with stopping_at(OwnedFolder, "move_to", rename), (
        pytest.raises(SimulatedCrash) if rename <= 8 else nullcontext()
    ):
        upkeep.erase_orders(root, orders.filter("order_id < 2"))
    reopened = SnapshotRoot(Folder(spark, folder.path))
    expected = orders if rename <= 2 else orders.filter("order_id >= 2")
    assert_same_rows(reopened.read_newest_finished(), expected)
    assert control.verify_finished_run(reopened, "r1") == expected.count()


def test_files_are_never_deleted_from_unowned_root(spark, root, snapshots, folder):
    root.finish_run("r4", written_count=12)
    files = list_data_files(root.folder)
    unowned_root = SnapshotRoot(Folder(spark, root.folder.path))
    orders_to_erase = make_dataframe(spark, [order(3)])
    with pytest.raises(PermissionError):
        upkeep.apply_retention(unowned_root, COMPLETED_RUN_IDS)
    with pytest.raises(PermissionError):
        upkeep.erase_orders(unowned_root, orders_to_erase)

    copied_root = upkeep.copy_excluding_orders(
        unowned_root, orders_to_erase, folder / "copy"
    )
    assert_same_rows(copied_root.read(), snapshots.filter("order_id <> 3"))
    assert copied_root.manifest("r4") == root.manifest("r4")
    assert list_data_files(root.folder) == files


def test_reconcile_detects_values_swapped_between_rows_columns_or_array_positions(
    spark,
):
    def with_order_date(day: int, *rows: dict) -> list[dict]:
        return [{**row, "order_date": date(2026, 1, day)} for row in rows]

    base = [
        *with_order_date(
            1, order(1, delivery_lon=0.0), order(2, delivery_lat=float("nan"))
        ),
        *with_order_date(
            2, order(3, order_amount="1.00"), order(4, order_amount="2.00")
        ),
        *with_order_date(3, order(5, customer_name="x", shipping_address=None)),
        *with_order_date(4, order(6, promo_codes=["A", None])),
        *with_order_date(5, order(7), order(7)),
    ]
    current = [
        *with_order_date(
            1, order(2, delivery_lat=float("nan")), order(1, delivery_lon=-0.0)
        ),
        *with_order_date(
            2, order(3, order_amount="2.00"), order(4, order_amount="1.00")
        ),
        *with_order_date(3, order(5, customer_name=None, shipping_address="x")),
        *with_order_date(4, order(6, promo_codes=[None, "A"])),
    ]
    daily_report = (
        compare.reconcile(make_dataframe(spark, base), make_dataframe(spark, current))
        .orderBy("order_date")
        .drop("order_date")
    )
    assert collect_tuples(daily_report) == [
        (2, 2, True),
        (2, 2, False),
        (1, 1, False),
        (1, 1, False),
        (2, 0, False),
    ]


@pytest.mark.parametrize("first_runs", [0, 4])
def test_incremental_history_matches_full_rebuild_without_expired_snapshots(
    spark, folder, data_dirs, first_runs
):
    snapshots = ORDER_SNAPSHOTS.read(spark, data_dirs["awkward"])
    runs = finished_runs(EXTRACT_RUNS.read(spark, data_dirs["awkward"]))
    table = VersionedTable(folder)
    history.update_history(table, snapshots, runs[:first_runs])
    for run in [*runs[first_runs:], runs[-1]]:
        history.update_history(table, snapshots.filter(snapshots.run == run), [run])
    assert_same_rows(table.read(), history.order_history(snapshots, runs))


def test_incremental_refresh_applies_lookback_and_commits_watermark_atomically(
    spark, folder
):
    def make_order_at(key: int, offset: timedelta, **overrides) -> dict:
        return order(key, created_at=NOON + offset, **overrides)

    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    base = make_dataframe(
        spark, [make_order_at(1, -2 * week), make_order_at(2, timedelta(0))]
    )
    source = make_dataframe(
        spark,
        [
            make_order_at(2, timedelta(0)),
            make_order_at(3, -week),
            make_order_at(4, microsecond - week),
            make_order_at(5, 2 * week),
        ],
    )
    target = VersionedTable(folder)

    with stopping_at(VersionedTable, "commit"), pytest.raises(SimulatedCrash):
        incremental.refresh(source, base, target)
    assert not target.exists()

    first_refresh = incremental.refresh(source, base, target)
    assert dict(collect_tuples(first_refresh, "order_id", "action")) == {
        1: "kept",
        2: "replaced",
        4: "inserted",
        5: "inserted",
    }
    assert first_refresh.count() == 4
    second_refresh = incremental.refresh(source, base, target)
    assert sorted(collect_tuples(second_refresh, "order_id", "action")) == [
        (1, "kept"),
        (2, "kept"),
        (4, "kept"),
        (5, "replaced"),
    ]
