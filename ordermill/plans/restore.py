"""Restore job: recover the orders table from its snapshots."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.loading.defaults import get_max_order_id
from ordermill.loading.table import OrdersTable, InsertRejectedError, constraint_checks
from ordermill.quality.checks import ObservedChecks
from ordermill.snapshots import control
from ordermill.snapshots.root import SnapshotRoot

log = logging.getLogger(__name__)


def restore(
    root: SnapshotRoot, finished_run_ids: Sequence[str], table: OrdersTable
) -> str | None:
    """Replace the table with the latest finished run and return its ID. Does nothing if no run has finished.

    Keys, UUIDs and all other values are preserved. The table is replaced only after the staged copy passes the
    constraint checks and matches the run's control totals. The next key is set above the maximum key across all
    runs, because consumers may have read even an unfinished run.
    """
    if not finished_run_ids:
        log.warning("No run has finished, so %s stays as it is", table.name)
        return None
    run_id = max(finished_run_ids)
    snapshots = root.read()
    run_df = snapshots.filter(col("run") == run_id).drop("run")
    observed_checks = ObservedChecks(run_df, constraint_checks())
    expected = (root.manifest(run_id) or {}).get(
        control.MANIFEST_ENTRY
    ) or control.collect_control_totals(run_df)

    def verify(staged_df: DataFrame) -> None:
        table.refuse_on(observed_checks.results(staged_df))
        control.verify(run_id, staged_df, expected)
        if staged_df.select("order_id").distinct().count() != expected["rows"]:
            raise InsertRejectedError(
                f"Nothing was inserted into {table.name}: run {run_id} holds a key twice"
            )

    table.replace(
        observed_checks.rows, verify, next_key=get_max_order_id(snapshots) + 1
    )
    log.info("Restored %d orders of run %s", expected["rows"], run_id)
    return run_id
