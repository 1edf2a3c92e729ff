"""End-to-end tests for the CLI commands."""

import json

import pytest

from ordermill.cli import main
from ordermill.schema import CHANGE_SCHEMA
from ordermill.snapshots.root import SnapshotRoot
from ordermill.sources.tables import (
    ORDER_CHANGES,
    ORDER_INSERTS,
    SOURCE_ORDERS,
    STAGED_ORDERS,
)
from ordermill.sources.versioned import VersionedTable
from tests.support import (
    change,
    make_dataframe,
    order,
    staged,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def root(folder) -> SnapshotRoot:
    return SnapshotRoot(folder / "root")


def test_runbook_end_to_end(spark, folder, root, log, capsys):
    table_args = ["--table", "cli_tests.orders"]
    assert main(["seed", "--home", folder.path, *table_args]) == 0
    for run_id in ("r1", "r2", "r3"):
        assert (
            main(
                ["extract", "--root", root.folder.path, "--run-id", run_id, *table_args]
            )
            == 0
        )
    assert root.manifest("r3")["quality_ok"] and root.read().count() == 3_000
    assert main(["report", *table_args]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT count(*) AS how_many FROM sales",
                "--view",
                "sales",
                *table_args,
            ]
        )
        == 0
    )
    assert "6_running_revenue" in log.text and "result\nhow_many\n1000" in log.messages

    capsys.readouterr()
    assert main(["expired", "--root", root.folder.path]) == 0
    assert capsys.readouterr().out.split() == [root.run_folder("r1").path]


def test_commands_resolve_table_by_folder_and_name_without_catalog(
    spark, folder, root, log
):
    table_args = ["--home", folder.path, "--table", "cli_tests.found"]
    root_args = ["--root", root.folder.path]
    commands = (
        ["seed", "--rows", "7"],
        ["extract", *root_args],
        ["seed", "--rows", "3"],
        ["restore", *root_args],
    )
    for command in (*commands, ["report"]):
        assert main([*command, *table_args]) == 0
        spark.sql("DROP TABLE IF EXISTS cli_tests.found")
    assert "1_row_count\ntotal_rows\n7" in log.messages
    assert main(["schemas", *root_args, "--output", folder.path]) == 0
    assert spark.read.parquet((folder / "all_runs").path).count() == 7


def test_superseded_versions_are_listed(spark, folder, capsys):
    oldest_version, *_ = (
        VersionedTable(folder / "totals").publish(spark.range(1, numPartitions=1))
        for _ in range(10)
    )
    assert main(["superseded", "--folder", folder.path]) == 0
    assert capsys.readouterr().out.split() == [oldest_version.path]


def test_load_and_query_commands_write_results(spark, folder, data_dirs):
    data_dir = data_dirs["sf0.001"]
    output_args = ["--output", (folder / "out").path]
    table_args = ["--home", folder.path, "--table", "cli_tests.loaded"]
    assert main(["load", ORDER_INSERTS.path(data_dir), *table_args, *output_args]) == 0
    assert main(["query", "status_counts", "--data", data_dir, *output_args]) == 0
    assert (folder / "out").names() == ["batches", "refusals", "status_counts"]
    assert main(["query", "status_counts", "--data", data_dir, *output_args]) == 1


def test_io_failure_exits_nonzero_without_logging_password(
    spark, tmp_path, data_dirs, log
):
    # Dummy password for testing only.
    url = "jdbc:derby:memory:absent;password=not-a-real-password"
    (tmp_path / "secret.json").write_text(
        json.dumps({"url": url, "password": "not-a-real-password"})
    )
    assert (
        main(
            [
                "extract",
                "--secret-file",
                str(tmp_path / "secret.json"),
                "--root",
                str(tmp_path / "root"),
            ]
        )
        == 1
    )
    source_path = SOURCE_ORDERS.path(data_dirs["sf0.001"])
    assert (
        main(
            [
                "extract",
                "--parquet",
                source_path,
                "--root",
                str(tmp_path / "secret.json"),
            ]
        )
        == 1
    )
    assert (
        log.text.count("extract failed") == 2 and "not-a-real-password" not in log.text
    )


def test_custom_rules_extend_standard_checks(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path, source_orders=[order(1), order(2, order_amount="0.00")]
    )
    source_args = ["--parquet", SOURCE_ORDERS.path(data_dir), "--min-rows", "2"]
    assert (
        main(
            [
                "check",
                *source_args,
                "--rule",
                "paid=order_amount >= 0.01",
                "--output",
                folder.path,
            ]
        )
        == 0
    )
    report_df = spark.read.parquet((folder / "checks").path)
    assert report_df.count() == 15
    assert collect_tuples(report_df.filter("NOT passed")) == [
        ("paid", "*", 1, False, False)
    ]
    with pytest.raises(SystemExit):
        main(["check", *source_args, "--rule", "order_amount >= 0.01"])


def test_verify_diff_and_query_snapshot_runs(spark, tmp_path, folder, root, log):
    root_args = ["--root", root.folder.path]
    for run_id, orders in {
        "r1": [order(1, order_status="shipped")],
        "r2": [order(1), order(2)],
    }.items():
        make_dataframe(spark, orders).write.parquet((folder / run_id).path)
        rule_args = ["--min-rows", "1", "--rule", "first=order_id = 1"]
        assert (
            main(
                [
                    "extract",
                    "--parquet",
                    (folder / run_id).path,
                    *root_args,
                    "--run-id",
                    run_id,
                    *rule_args,
                ]
            )
            == 0
        )
    assert [root.manifest(run_id)["quality_ok"] for run_id in root.runs()] == [
        True,
        False,
    ]

    as_of_args = [
        "--snapshot",
        root.folder.path,
        "--as-of",
        root.manifest("r1")["finished_at"],
    ]
    assert main(["diff", *as_of_args, *root_args, "--output", folder.path]) == 0
    diff_df = spark.read.parquet((folder / "differences").path)
    assert sorted(collect_tuples(diff_df)) == [
        (1, "changed", ["order_status"], 0),
        (2, "removed", [], -10),
    ]
    assert main(["history", *root_args, "--target", (folder / "history").path]) == 0
    assert VersionedTable(folder / "history").read().count() == 3
    assert main(["trends", *root_args, "--output", folder.path]) == 0
    assert spark.read.parquet((folder / "status_transitions").path).count() == 2

    assert (
        main(["verify", *root_args]) == 0
        and "Run r2 still holds its 2 rows" in log.messages
    )
    (root.run_folder("r2") / "order_status=delivered").remove()
    assert main(["verify", *root_args]) == 1


def test_merge_changes_and_upsert_staged_rows(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        source_orders=[order(1), order(2)],
        order_changes=[change(1, "delete", 1), change(2, "delete", 2, hours=1)],
        staged_orders=[staged(1, 3), staged(2, None)],
    )
    target = VersionedTable(folder / "orders")
    quarantine = VersionedTable(folder / "quarantine")
    common_args = [
        "--parquet",
        SOURCE_ORDERS.path(data_dir),
        "--target",
        target.folder.path,
    ]
    assert (
        main(
            [
                "merge",
                *common_args,
                "--changes",
                ORDER_CHANGES.path(data_dir),
                "--until",
                "2026-01-15T13:00",
            ]
        )
        == 0
    )
    assert collect_tuples(target.read(), "order_id") == [(2,)]
    upsert_args = [
        "--landed",
        STAGED_ORDERS.path(data_dir),
        "--quarantine",
        quarantine.folder.path,
    ]
    assert main(["upsert", *common_args, *upsert_args]) == 0
    assert (target.read().count(), collect_tuples(quarantine.read(), "stage_id")) == (
        3,
        [(2,)],
    )


def test_named_query_accepts_arguments_and_appears_in_help(
    spark, tmp_path, log, capsys
):
    data_dir = write_tables(tmp_path, source_orders=[order(1, order_status="pending")])
    query_args = ["query", "overdue_deliveries", "--data", data_dir]
    for now, expected in {
        "2026-01-18T12:00": "False",
        "2026-01-18T12:01": "True",
    }.items():
        assert main([*query_args, "--set", f"now={now}"]) == 0
        assert log.messages[-1].endswith(expected)
    assert main([*query_args, "--set", "then=2026-01-18"]) == 1
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "overdue_deliveries(now)\n    Each open order's due time"
        in capsys.readouterr().out
    )


def test_erase_writes_to_new_snapshot_root(spark, tmp_path, folder, root):
    root.write_run(make_dataframe(spark, [order(1), order(2)]), "r1")
    changes_path = ORDER_CHANGES.path(
        write_tables(tmp_path, order_changes=[change(1, "delete", 2)])
    )
    assert (
        main(
            [
                "erase",
                "--root",
                root.folder.path,
                "--changes",
                changes_path,
                "--into",
                (folder / "new").path,
            ]
        )
        == 0
    )
    assert collect_tuples(SnapshotRoot(folder / "new").read(), "run", "order_id") == [
        ("r1", 1)
    ]
    assert root.read().count() == 2


def test_follow_resumes_from_checkpoint(spark, tmp_path, folder, log):
    initial_path = SOURCE_ORDERS.path(
        write_tables(tmp_path, source_orders=[order(1), order(2)])
    )
    input_path = (folder / "inbox").path
    for event in (
        change(1, "update", 1, order_status="refunded"),
        change(2, "delete", 2),
    ):
        make_dataframe(spark, [event], CHANGE_SCHEMA).write.parquet(
            input_path, mode="append"
        )
        job_args = [
            "status-revenue",
            "--input",
            input_path,
            "--folder",
            (folder / "job").path,
            "--opening",
            initial_path,
        ]
        assert main(["follow", *job_args]) == 0
    assert log.messages[-1].splitlines()[2:] == ["refunded      1            10.00"]
