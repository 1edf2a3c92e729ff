"""Control totals: row counts and a checksum, computed at write time and used to validate stored snapshots."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64, zeroifnull

from ordermill.reports import figures
from ordermill.schema import STATUSES
from ordermill.snapshots.root import SnapshotRoot

MANIFEST_ENTRY = "control_totals"

_HASH_SUM_COLUMN = "row_hashes_sum"


class IncompleteSnapshotError(RuntimeError):
    """A stored snapshot's rows, statuses or amounts do not match its source."""


def control_totals() -> list[Column]:
    """Return aggregates for total ``rows``, rows per known status, and a ``checksum`` of keys, amounts and statuses."""
    return _totals(lit(1), _row_hash())


def checksummed_digest(orders: DataFrame) -> DataFrame:
    """Return the report digest with a hash sum column, so it can be verified in place of the orders."""
    return figures.digest(orders, F.sum(_row_hash()).alias(_HASH_SUM_COLUMN))


def collect_control_totals(orders: DataFrame) -> dict[str, Any]:
    """Compute :func:`control_totals` from a three-column scan of the orders or from a :func:`checksummed_digest`."""
    totals = (
        _totals(col("orders_seen"), col(_HASH_SUM_COLUMN))
        if _HASH_SUM_COLUMN in orders.columns
        else control_totals()
    )
    return orders.agg(*totals).first().asDict()


def verify(run: str, snapshot: DataFrame, expected: Mapping[str, Any]) -> None:
    """Raise :class:`IncompleteSnapshotError` unless a run's stored rows match the expected control totals."""
    actual = collect_control_totals(snapshot)
    if mismatched := [name for name in actual if actual[name] != expected[name]]:
        raise IncompleteSnapshotError(
            f"Run {run} reads back {actual['rows']} of {expected['rows']} rows; totals differ in {', '.join(mismatched)}"
        )


def verify_finished_run(root: SnapshotRoot, run: str) -> int:
    """Verify a finished run against its manifest to detect lost or added files, and return its row count."""
    expected = (root.manifest(run) or {}).get(MANIFEST_ENTRY)
    if expected is None:
        raise IncompleteSnapshotError(f"Run {run} has no manifest with control totals")
    verify(run, root.read_run(run), expected)
    return expected["rows"]


def _row_hash() -> Column:
    # An empty status is read back as null, so both must hash to the same value.
    status = coalesce("order_status", lit(""))
    return xxhash64(col("order_id").cast("long"), "order_amount", status).cast(
        "decimal(28,0)"
    )


def _totals(order_count: Column, hash_sum: Column) -> list[Column]:
    """Build control totals for rows that each represent ``order_count`` orders whose hashes add up to ``hash_sum``."""
    counts_by_name = {"rows": order_count} | {
        status: when(col("order_status") == status, order_count) for status in STATUSES
    }
    count_aggs = (
        zeroifnull(F.sum(count)).alias(name) for name, count in counts_by_name.items()
    )
    return [*count_aggs, F.sum(hash_sum).cast("string").alias("checksum")]
