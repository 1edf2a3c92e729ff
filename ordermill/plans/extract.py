"""Extract job: run quality checks on the orders, write a timestamped snapshot, verify it and build reports.

The source is read only once, during the write, which also collects check metrics and control totals.
Reports are then built from the snapshot. Every step therefore sees the same rows, even when the
source is a live database, and nothing has to be cached or staged first.

The snapshot is scanned twice: once for the summary, which counts distinct customers, and once to build a small
pre-aggregated digest used for verification, the unknown-status check and all other reports.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import coalesce, col, count_if, lit, map_from_arrays

from ordermill.quality.checks import Check, ObservedChecks, standard_checks
from ordermill.reports import figures, revenue, summary
from ordermill.reports.display import store_and_log
from ordermill.schema import STATUSES
from ordermill.session import run_concurrently
from ordermill.snapshots import control
from ordermill.snapshots.root import REPORTS, SnapshotRoot
from ordermill.snapshots.runs import latest_unfinished_run, run_stamp
from ordermill.sources.catalog import register_temp_view
from ordermill.sources.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """A completed extract. ``snapshot`` has been verified against ``source_totals`` and aggregated into ``digest``."""

    run_id: str
    checks: list[Row]
    source_totals: Mapping[str, Any]
    snapshot: DataFrame
    digest: DataFrame

    @property
    def written_count(self) -> int:
        """The number of rows that were read, written and read back."""
        return self.source_totals["rows"]

    @property
    def failed_checks(self) -> list[Row]:
        """The quality report rows for checks that failed."""
        return [check for check in self.checks if not check.passed]

    @property
    def quality_ok(self) -> bool:
        """Whether the source passed every check."""
        return not self.failed_checks

    def by_status(self) -> DataFrame:
        """Return the source row count, written row count and written revenue for each status.

        Known statuses were counted at the source. Others reuse the written count, which the checksum shows is equal.
        """
        source_counts = map_from_arrays(
            lit(list(STATUSES)), lit([self.source_totals[name] for name in STATUSES])
        )
        written_count = figures.order_count(self.digest)
        return self.digest.groupBy("order_status").agg(
            coalesce(source_counts[col("order_status")], written_count).alias(
                "source_count"
            ),
            written_count.alias("written_count"),
            figures.revenue(self.digest).alias("written_revenue"),
        )


def extract(
    orders: DataFrame,
    root: SnapshotRoot,
    run_id: str | None = None,
    checks: Sequence[Check] | None = None,
) -> ExtractResult:
    """Write all of ``orders`` as a snapshot under ``root``, running ``checks`` (the standard checks by default).

    Failed checks are logged and recorded in the run manifest but never abort the write. The manifest
    is written last, so a run that is interrupted or fails verification is never marked as finished.
    Reports are saved in the run folder, and the snapshot is registered as the temp view ``orders``.
    """
    spark, start_time, run_id = (
        orders.sparkSession,
        time.monotonic(),
        run_id or run_stamp(),
    )
    log.info(
        "Run %s extracts %s to %s",
        run_id,
        orders.schema.simpleString(),
        root.run_folder(run_id).path,
    )

    observed_checks = ObservedChecks(
        orders, standard_checks() if checks is None else checks
    )
    observation = Observation()
    empty_status_count = count_if(col("order_status") == "").alias("empty_statuses")
    root.write_run(
        observed_checks.rows.observe(
            observation, *control.control_totals(), empty_status_count
        ),
        run_id,
    )
    source_totals = observation.get
    snapshot = root.read_run(run_id)
    register_temp_view(snapshot)

    digest = materialize(control.checksummed_digest(snapshot), "digest")
    values_df = (
        digest
        if observed_checks.value_columns <= set(figures.DIGEST_KEYS)
        else snapshot
    )
    if source_totals.pop("empty_statuses"):
        # An empty status is read back as null but must still count as an unknown status.
        values_df = values_df.fillna({"order_status": ""})
    _, check_results, _ = run_concurrently(
        spark,
        lambda: control.verify(run_id, digest, source_totals),
        lambda: _log_checks(observed_checks.results(values_df)),
        lambda: store_and_log(
            extract_reports(snapshot, digest), root.run_folder(run_id) / REPORTS
        ),
    )

    result = ExtractResult(run_id, check_results, source_totals, snapshot, digest)
    root.finish_run(run_id, **_manifest_entries(result))
    elapsed = time.monotonic() - start_time
    log.info(
        "Run %s wrote %d rows in %.1f s; quality_ok=%s",
        run_id,
        result.written_count,
        elapsed,
        result.quality_ok,
    )
    return result


def restart(
    orders: DataFrame,
    root: SnapshotRoot,
    run_log: DataFrame,
    checks: Sequence[Check] | None = None,
) -> ExtractResult | None:
    """Retry the latest unfinished run, if any, under its original run ID. Other runs are not modified."""
    unfinished_run_id = latest_unfinished_run(run_log)
    if unfinished_run_id is None:
        log.info("No run has stopped, so there is nothing to redo")
        return None
    return extract(orders, root, unfinished_run_id, checks)


def extract_reports(
    orders: DataFrame, digest: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the standard extract reports. If ``digest`` is given, only the table summary scans ``orders``."""
    digest = orders if digest is None else digest
    return {
        "table_summary": summary.table_summary(orders),
        "status_counts": summary.status_counts(digest),
        "status_revenue_rating": revenue.status_revenue_rating(digest),
        "monthly_delivered_revenue": revenue.monthly_delivered_revenue(digest),
        "repeat_spend": revenue.repeat_spend(digest),
    }


def _log_checks(checks: list[Row]) -> list[Row]:
    for check in checks:
        level, outcome = (
            (logging.INFO, "passed") if check.passed else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "Check %s on %s %s: observed %d",
            check.rule,
            check.column_name,
            outcome,
            check.observed,
        )
    return checks


def _manifest_entries(result: ExtractResult) -> dict[str, Any]:
    return {
        "written_count": result.written_count,
        "quality_ok": result.quality_ok,
        "checks": [check.asDict() for check in result.checks],
        control.MANIFEST_ENTRY: result.source_totals,
    }
