"""Row-level validation rules: the orders table's constraints and user-defined conditions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ordermill import schema
from ordermill.functions.times import utc_day


@dataclass(frozen=True)
class Rule:
    """A named row-level predicate. As with a SQL CHECK constraint, false is a violation and null passes."""

    name: str
    holds: Column
    column: str = "*"

    @property
    def broken(self) -> Column:
        """Whether the row violates this rule; never null."""
        return self.holds.eqNullSafe(False)


def not_null(column: str) -> Rule:
    """Require a non-null value. Empty strings pass."""
    return Rule("not_null", isnotnull(column), column)


def non_negative(column: str) -> Rule:
    """Require a value greater than or equal to zero."""
    return Rule("non_negative", col(column) >= 0, column)


def in_range(column: str, min_value: int, max_value: int) -> Rule:
    """Require a value between ``min_value`` and ``max_value``, inclusive."""
    return Rule("range", col(column).between(min_value, max_value), column)


def allowed_values(column: str, values: Sequence[str]) -> Rule:
    """Require one of ``values``. Matching is case- and whitespace-sensitive."""
    return Rule("allowed_values", col(column).isin(*values), column)


def max_length(column: str, limit: int) -> Rule:
    """Require a string of at most ``limit`` code points, including trailing spaces."""
    return Rule("type_limit", length(column) <= limit, column)


def max_magnitude(column: str, limit: Decimal) -> Rule:
    """Require an absolute value of at most ``limit``."""
    return Rule("type_limit", col(column).between(-limit, limit), column)


def not_null_rules(columns: Sequence[str] = schema.ORDER_COLUMNS) -> list[Rule]:
    """Return a not-null rule for each of ``columns`` that the orders table requires."""
    return [not_null(column) for column in columns if column in schema.REQUIRED_COLUMNS]


def valid_amount() -> Rule:
    """Return the CHECK constraint that the amount is non-negative."""
    return non_negative("order_amount")


def valid_rating() -> Rule:
    """Return the CHECK constraint that the rating is null or between 1 and 5."""
    return in_range("customer_rating", schema.MIN_RATING, schema.MAX_RATING)


def valid_status() -> Rule:
    """Return the CHECK constraint that the status is one of ``schema.STATUSES``."""
    return allowed_values("order_status", schema.STATUSES)


def constraints(columns: Sequence[str] = schema.ORDER_COLUMNS) -> list[Rule]:
    """Return the orders table's NOT NULL constraints on ``columns`` and all of its CHECK constraints."""
    return [*not_null_rules(columns), valid_amount(), valid_rating(), valid_status()]


def type_limits() -> list[Rule]:
    """Return rules for the orders table's column length and precision limits."""
    return [
        max_length("customer_name", schema.MAX_NAME_LENGTH),
        max_length("order_status", schema.MAX_STATUS_LENGTH),
        max_magnitude("order_amount", schema.MAX_AMOUNT),
    ]


def insert_rules(columns: Sequence[str] = schema.ORDER_COLUMNS) -> list[Rule]:
    """Return all rules that a row must satisfy to be inserted into the orders table."""
    return [*constraints(columns), *type_limits()]


def plausibility_rules() -> list[Rule]:
    """Return consistency rules that the orders table does not enforce."""
    codes = array_compact("promo_codes")
    return [
        Rule("date_not_after_creation", col("order_date") <= utc_day("created_at")),
        Rule("coordinates_paired", isnull("delivery_lat") == isnull("delivery_lon")),
        Rule("latitude_in_range", col("delivery_lat").between(-90, 90)),
        Rule(
            "promo_codes_distinct",
            array_size(codes) == array_size(array_distinct(codes)),
        ),
    ]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one rule; never null."""
    return reduce(operator.or_, (rule.broken for rule in rules), lit(False))


def violations(rules: Sequence[Rule]) -> Column:
    """Return the rules that a row violates as an array of ``(rule, column_name)`` structs."""
    violation_structs = (
        when(
            rule.broken,
            struct(lit(rule.name).alias("rule"), lit(rule.column).alias("column_name")),
        )
        for rule in rules
    )
    return array_compact(array(*violation_structs))


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``violations`` column to the invalid ones."""
    is_invalid = violates_any(rules)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "violations", violations(rules)
    )


def violating_rows(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct combination of ``keys`` and violated rule."""
    _, invalid_df = split_valid(df, rules)
    return invalid_df.select(*keys, inline_outer("violations")).distinct()
