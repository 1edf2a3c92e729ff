"""The orders table, stored as versioned Parquet with the current version registered in the Spark catalog.

Parquet tables enforce nothing themselves, so defaults, keys and constraints are applied on write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.numbers import total
from ordermill.loading.defaults import (
    LineIdRange,
    get_max_order_id,
    with_defaults,
    with_surrogate_keys,
)
from ordermill.operators.skew import Lookup
from ordermill.quality import checks, rules
from ordermill.schema import (
    AMOUNT_TYPE,
    INSERTABLE_COLUMNS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    TOTAL_TYPE,
)
from ordermill.sources.catalog import check_replaceable, register_table
from ordermill.sources.storage import PARQUET_OPTIONS, Folder, materialize_with_metrics
from ordermill.sources.versioned import Version, VersionedTable

DEFAULT_NAME = "ecommerce.orders"
COMMENT = "Online shop orders, one row per order"

# Separate namespace for tables stored in a work folder, so they never replace a permanent table.
WORK_NAMESPACE = "ordermill_work"

log = logging.getLogger(__name__)


class InsertRejectedError(ValueError):
    """Raised when an entire insert is rejected because a row violates a constraint."""


@dataclass(frozen=True)
class LoadReport:
    """Load results: ``batches`` has input and loaded totals per batch, and ``refusals`` has the rejection reasons."""

    batches: DataFrame
    refusals: DataFrame


class OrdersTable:
    """The fifteen-column orders table ``name``, stored under ``home``. Supports only one writer at a time.

    Another process can locate the table from the folder and name alone, with or without a metastore.
    """

    def __init__(self, home: Folder, name: str = DEFAULT_NAME):
        self.home, self.name = home, name
        self._versions = VersionedTable(home / name)

    @classmethod
    def recreate(cls, home: Folder, name: str = DEFAULT_NAME) -> OrdersTable:
        """Create an empty table, replacing any table of the same name without deleting its files."""
        table = cls(home, name)
        check_replaceable(home.spark, name)
        table._switch_to(table._versions.draft(ORDER_SCHEMA), next_key=1)
        return table

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._versions.read()

    def next_key(self) -> int:
        """Return the next ``order_id`` to assign."""
        return max(
            get_max_order_id(self.read()) + 1, self._versions.latest().facts["next_key"]
        )

    def replace(
        self,
        orders: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        next_key: int = 1,
    ) -> None:
        """Overwrite the table with ``orders``. If ``verify`` raises on the written rows, the old version stays current.

        Subsequent inserts are assigned keys of at least ``next_key``.
        """
        check_replaceable(self.home.spark, self.name)
        staged_version = self._versions.write(_cast_to_order_schema(orders))
        if verify:
            verify(self._versions.read(staged_version))
        self._switch_to(staged_version, next_key)

    def fill(
        self,
        lines: DataFrame,
        seed: int | None = None,
        extent: LineIdRange | None = None,
    ) -> None:
        """Overwrite the table with ``lines``, validating on write. Raise :class:`InsertRejectedError` on violations."""
        observed = checks.ObservedChecks(
            with_surrogate_keys(_prepare_lines(lines), 0, seed, extent),
            constraint_checks(),
        )
        self.replace(
            observed.rows, lambda written: self.refuse_on(observed.results(written))
        )

    def insert(self, lines: DataFrame) -> None:
        """Append all ``lines`` in ``line_id`` order, or raise :class:`InsertRejectedError` and append none."""
        prepared = _prepare_lines(lines)
        self.refuse_on(
            checks.run_checks(
                prepared, *constraint_checks(INSERTABLE_COLUMNS)
            ).collect()
        )
        self._append(prepared)

    def load_batches(self, lines: DataFrame) -> LoadReport:
        """Load each ``batch_id`` in full, or reject the whole batch if any of its rows violates a constraint.

        All batches are validated in one aggregation and appended in one write, regardless of count or size. The
        report's metrics come from that aggregation and are reconciled against the written rows.
        """
        prepared = _prepare_lines(lines)
        is_accepted = col("accepted")
        batches, (min_line_id, max_line_id, row_count, total_amount) = (
            materialize_with_metrics(
                _validate_batches(prepared),
                "batches",
                F.min(when(is_accepted, col("first"))),
                F.max(when(is_accepted, col("last"))),
                zeroifnull(F.sum("loaded_rows")),
                total("loaded_amount"),
            )
        )
        rejected = Lookup(batches.filter(~is_accepted).select("batch_id"), ["batch_id"])
        inserted = self._append(
            rejected.join(prepared, "left_anti"),
            LineIdRange(min_line_id, max_line_id, row_count),
        )
        if tuple(inserted.agg(count("*"), total("order_amount")).first()) != (
            row_count,
            total_amount,
        ):
            raise RuntimeError(
                f"{self.name} does not read back the {row_count} rows that were loaded"
            )
        return LoadReport(
            batches.drop("first", "last", "faults"), _count_rejection_reasons(batches)
        )

    def refuse_on(self, results: Iterable[Row]) -> None:
        """Raise :class:`InsertRejectedError` if any check in ``results`` failed."""
        reasons = [
            f"{row.observed} rows break {row.rule} on {row.column_name}"
            for row in results
            if not row.passed
        ]
        if reasons:
            raise InsertRejectedError(
                f"Nothing was inserted into {self.name}: {'; '.join(reasons)}"
            )

    def _switch_to(self, staged_version: Version, next_key: int) -> None:
        self._versions.commit(staged_version, next_key=next_key)
        register_table(self.home, self.name, staged_version.path, ORDER_SCHEMA, COMMENT)
        log.info("Table %s keeps its files in %s", self.name, staged_version.path)

    def _append(self, lines: DataFrame, extent: LineIdRange | None = None) -> DataFrame:
        """Append validated rows with new surrogate keys, and return them as read back from the table."""
        last_key = self.next_key() - 1
        path = self._versions.latest().path
        _cast_to_order_schema(
            with_surrogate_keys(lines, last_key, extent=extent)
        ).write.options(**PARQUET_OPTIONS).mode("append").parquet(path)
        if self.home.spark.catalog.tableExists(self.name):
            self.home.spark.catalog.refreshTable(self.name)
        return self.read().filter(col("order_id") > last_key)


def constraint_checks(columns: Iterable[str] = ORDER_COLUMNS) -> list[checks.Check]:
    """Build a check for each of the table's row-level constraints."""
    return [checks.no_row_breaks(rule) for rule in rules.insert_rules(columns)]


def refusals(lines: DataFrame) -> DataFrame:
    """Dry-run :meth:`OrdersTable.load_batches` and return each batch's violated rules with failing row counts."""
    return _count_rejection_reasons(_validate_batches(_prepare_lines(lines)))


def _prepare_lines(lines: DataFrame) -> DataFrame:
    return with_defaults(lines).withColumn(
        "order_amount", F.round("order_amount", AMOUNT_TYPE.scale)
    )


def _cast_to_order_schema(orders: DataFrame) -> DataFrame:
    """Cast the order columns to their schema types. Failed casts yield null; rejection is left to the checks."""
    return orders.select(
        *(col(field.name).try_cast(field.dataType) for field in ORDER_SCHEMA)
    )


def _validate_batches(lines: DataFrame) -> DataFrame:
    """Return each batch's outcome, ``first`` and ``last`` line IDs, and ``faults`` (row counts per violation list)."""
    insert_rules = rules.insert_rules(INSERTABLE_COLUMNS)
    violations = when(rules.violates_any(insert_rules), rules.violations(insert_rules))
    violation_stats = lines.groupBy("batch_id", violations.alias("violations")).agg(
        count("*").alias("lines"),
        F.sum("order_amount").alias("amount"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    is_invalid = isnotnull("violations")
    invalid_count = zeroifnull(F.sum(when(is_invalid, col("lines"))))
    return violation_stats.groupBy("batch_id").agg(
        F.sum("lines").alias("offered_rows"),
        invalid_count.alias("bad_rows"),
        (invalid_count == 0).alias("accepted"),
        when(invalid_count == 0, F.sum("lines")).otherwise(0).alias("loaded_rows"),
        when(invalid_count == 0, F.sum("amount"))
        .otherwise(0)
        .cast(TOTAL_TYPE)
        .alias("loaded_amount"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        collect_list(when(is_invalid, struct("violations", "lines"))).alias("faults"),
    )


def _count_rejection_reasons(batches: DataFrame) -> DataFrame:
    violations = batches.select("batch_id", inline("faults")).select(
        "batch_id", "lines", inline("violations")
    )
    return violations.groupBy("batch_id", "rule", "column_name").agg(
        F.sum("lines").alias("bad_rows")
    )
