"""Materialized aggregates maintained incrementally from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, when

from ordermill.changes.merge import is_delete
from ordermill.changes.replica import MAX_DELTAS, COMPACTION_RATIO, Replica
from ordermill.functions.numbers import revenue_amount, total
from ordermill.reports.daily import with_running_total
from ordermill.sources.storage import Folder
from ordermill.sources.versioned import VersionedTable


class IncrementalTotals:
    """Maintains ``order_count`` and ``total_revenue`` grouped by the expression ``group``, aliased as ``name``.

    Changes have no before image, so a narrow ledger table tracks each order's grouping key and amount.
    The totals record the last ledger version they include and always resume from it, so neither a
    failure between the two writes nor a replayed change causes double counting.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        group: Column,
        max_deltas: int = MAX_DELTAS,
        rewrite_share: float = COMPACTION_RATIO,
    ):
        self._name = name
        self._booking = ["order_id", group.alias(name), "order_amount"]
        self._ledger = Replica(
            folder / "ledger", max_deltas, rewrite_share, sorted_by_key=True
        )
        self._totals = VersionedTable(folder / "totals")

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the ledger and totals from ``orders`` if they do not exist yet."""
        self._ledger.start_from(orders.select(*self._booking))
        if not self._totals.exists():
            initial_measures = {
                "order_count": lit(1),
                "total_revenue": col("order_amount"),
            }
            self._publish(self._ledger.read().withColumns(initial_measures))

    def apply(self, changes: DataFrame) -> None:
        """Update the totals by retracting each changed order's old values and adding its new ones."""
        self._ledger.apply(changes.select("change_id", "op", *self._booking))
        previous = self._totals.latest()
        entries = array(
            _signed_ledger_entry(col("before"), sign=-1),
            _signed_ledger_entry(col("after"), sign=1),
        )
        transitions = self._ledger.transitions(since=previous.facts["ledger_version"])
        adjustments = transitions.select(inline(entries)).filter(~is_delete())
        self._publish(
            self._totals.read(previous).unionByName(
                adjustments.select(*previous.schema.names)
            )
        )
        self._ledger.compact_if_due()

    def read(self) -> DataFrame:
        """Return the totals for groups with at least one order."""
        return self._totals.read()

    def _publish(self, contributions: DataFrame) -> None:
        totals = contributions.groupBy(self._name).agg(
            F.sum("order_count").alias("order_count"),
            total("total_revenue").alias("total_revenue"),
        )
        self._totals.refresh(
            totals.filter(col("order_count") > 0), ledger_version=self._ledger.version()
        )


def _signed_ledger_entry(entry: Column, sign: int) -> Column:
    """Add signed ``order_count`` and ``total_revenue`` fields holding the entry's contribution to its group."""
    amount = entry["order_amount"] if sign > 0 else -entry["order_amount"]
    return entry.withField("order_count", lit(sign)).withField("total_revenue", amount)


def status_totals(folder: Folder) -> IncrementalTotals:
    """Return incremental order counts and revenue by status. Null statuses form their own group."""
    return IncrementalTotals(folder, "order_status", col("order_status"))


def daily_totals(folder: Folder) -> IncrementalTotals:
    """Return incremental revenue totals by order date. Non-revenue orders are grouped under a null date."""
    return IncrementalTotals(
        folder, "order_date", when(revenue_amount().isNotNull(), col("order_date"))
    )


def refresh_daily_revenue(totals: IncrementalTotals, changes: DataFrame) -> DataFrame:
    """Apply changes to :func:`daily_totals` and return daily revenue before and after, with a running total."""
    before = totals.read().select("order_date", col("total_revenue").alias("before"))
    totals.apply(changes)
    daily_revenue = (
        before.unionByName(totals.read(), allowMissingColumns=True)
        .filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(
            total("before").alias("revenue_before"),
            total("total_revenue").alias("daily_revenue"),
        )
    )
    return with_running_total(daily_revenue)
