"""Table-level data quality checks, evaluated together in a single scan."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill.quality import rules
from ordermill.quality.rules import Rule

MINIMUM_ROWS = 1_000


def _is_zero(observed: Any) -> Any:
    return observed == 0


@dataclass(frozen=True)
class Check:
    """An aggregate metric and its pass condition. The condition must accept either a Column or a number."""

    rule: str
    column: str
    observed: Column
    passes: Callable[[Any], Any] = _is_zero
    counts_values: bool = False


def min_rows(minimum: int = MINIMUM_ROWS) -> Check:
    """Build a check that passes when the table has at least ``minimum`` rows."""
    return Check("min_rows", "*", count("*"), lambda observed: observed >= minimum)


def no_row_breaks(rule: Rule) -> Check:
    """Build a check that counts the rows violating ``rule``."""
    return Check(rule.name, rule.column, count_if(rule.broken))


def distinct_violations_check(rule: Rule) -> Check:
    """Build a check that counts the distinct values, rather than rows, violating a single-column rule."""
    invalid_value = when(rule.broken, col(rule.column))
    return Check(
        rule.name, rule.column, count_distinct(invalid_value), counts_values=True
    )


def standard_checks(minimum_rows: int = MINIMUM_ROWS) -> list[Check]:
    """Return the fourteen checks that an extract runs by default."""
    return [
        min_rows(minimum_rows),
        *map(no_row_breaks, rules.not_null_rules()),
        no_row_breaks(rules.valid_amount()),
        distinct_violations_check(rules.valid_status()),
        no_row_breaks(rules.valid_rating()),
    ]


def quality_report(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, even for an empty table. ``verdict`` is true on every row if all checks passed."""
    metrics_df = rows.agg(
        *(check.observed.alias(f"check_{index}") for index, check in enumerate(checks))
    )
    pass_conditions = [
        check.passes(col(name))
        for check, name in zip(checks, metrics_df.columns, strict=True)
    ]
    results = (
        struct(
            lit(check.rule).alias("rule"),
            lit(check.column).alias("column_name"),
            col(name).alias("observed"),
            condition.alias("passed"),
        )
        for check, name, condition in zip(
            checks, metrics_df.columns, pass_conditions, strict=True
        )
    )
    return metrics_df.select(
        inline(array(*results)), reduce(operator.and_, pass_conditions).alias("verdict")
    )


def run_checks(rows: DataFrame, *checks: Check) -> DataFrame:
    """Return :func:`quality_report` without the ``verdict`` column."""
    return quality_report(rows, checks).drop("verdict")


class ObservedChecks:
    """Checks collected as observed metrics during the first action on ``rows``, such as a write.

    They need no extra scan and see exactly the same rows as the action.
    """

    def __init__(self, rows: DataFrame, checks: Sequence[Check]):
        self._checks = {f"check_{index}": check for index, check in enumerate(checks)}
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, *self._aggregates(counts_values=False)
        )

    @property
    def value_columns(self) -> set[str]:
        """The columns required in the DataFrame passed to :meth:`results`."""
        return {check.column for check in self._checks.values() if check.counts_values}

    def results(self, values_df: DataFrame) -> list[Row]:
        """Return the same rows as :func:`run_checks`, once the action has completed.

        Spark observations do not support distinct aggregates, so distinct-count checks run on ``values_df``,
        which can be any DataFrame with the same distinct values as ``rows`` in the checked columns.
        """
        metrics = (
            self._observation.get
            | values_df.agg(*self._aggregates(counts_values=True)).first().asDict()
        )
        return [
            Row(
                rule=check.rule,
                column_name=check.column,
                observed=metrics[name],
                passed=check.passes(metrics[name]),
            )
            for name, check in self._checks.items()
        ]

    def _aggregates(self, counts_values: bool) -> list[Column]:
        """Return the aggregates of checks matching ``counts_values``, plus a row count so the list is never empty."""
        check_names = (
            name
            for name, check in self._checks.items()
            if check.counts_values == counts_values
        )
        return [
            count("*").alias("rows"),
            *(self._checks[name].observed.alias(name) for name in check_names),
        ]


def rule_report(rows: DataFrame, row_rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, counting the rows that violate it and those where it evaluates to null."""
    results = (
        struct(
            lit(rule.name).alias("rule"),
            count_if(rule.broken).alias("observed"),
            count_if(rule.holds.isNull()).alias("unknown_rows"),
        )
        for rule in row_rules
    )
    report_df = rows.agg(array(*results).alias("results")).select(inline("results"))
    return report_df.withColumn("passed", _is_zero(col("observed")))


def unique_key_report(rows: DataFrame, key: str = "order_id") -> DataFrame:
    """Return one row with the number of excess duplicate rows and of duplicated keys. Null keys are ignored.

    This runs separately from the other checks because it shuffles every key.
    """
    duplicate_keys_df = (
        rows.filter(isnotnull(key)).groupBy(key).count().filter(col("count") > 1)
    )
    return duplicate_keys_df.agg(
        lit("unique_key").alias("rule"),
        lit(key).alias("column_name"),
        zeroifnull(F.sum(col("count") - 1)).alias("observed"),
        count("*").alias("repeated_keys"),
        _is_zero(count("*")).alias("passed"),
    )
