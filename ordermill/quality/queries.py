"""Named queries that run data quality checks and audits on the tables in a data directory."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.quality import audits, checks, profile, rules, volume
from ordermill.sources.tables import SOURCE_ORDERS, SOURCE_READ_AT, STAGED_ORDERS

LAST_FULL_DAY = SOURCE_READ_AT.date() - timedelta(days=1)


def dq_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staging table has at least 1,000 rows; fewer suggest an incomplete load."""
    return checks.run_checks(STAGED_ORDERS.read(spark, data_dir), checks.min_rows())


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the staging table; the orders table would reject these rows."""
    not_null_checks = map(checks.no_row_breaks, rules.not_null_rules())
    return checks.run_checks(STAGED_ORDERS.read(spark, data_dir), *not_null_checks)


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows with a negative amount, which would understate revenue."""
    return checks.run_checks(
        STAGED_ORDERS.read(spark, data_dir), checks.no_row_breaks(rules.valid_amount())
    )


def dq_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invalid statuses in the staging table, which the revenue filters would miss."""
    return checks.run_checks(
        STAGED_ORDERS.read(spark, data_dir),
        checks.distinct_violations_check(rules.valid_status()),
    )


def dq_nullable_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows with a rating outside 1 to 5, which would distort average ratings."""
    return checks.run_checks(
        STAGED_ORDERS.read(spark, data_dir), checks.no_row_breaks(rules.valid_rating())
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 14 standard checks on the orders and staging tables and report pass or fail for each."""
    standard_checks = checks.standard_checks()
    return _report_on_source_and_staged(
        spark, data_dir, lambda df: checks.quality_report(df, standard_checks)
    )


def dq_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra rows with a duplicate order key in the orders and staging tables."""
    return _report_on_source_and_staged(spark, data_dir, checks.unique_key_report)


def dq_type_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values that exceed the orders table's column length or precision limits."""
    limit_checks = map(checks.no_row_breaks, rules.type_limits())
    return checks.run_checks(STAGED_ORDERS.read(spark, data_dir), *limit_checks)


def dq_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged rows that violate a constraint, with the rule and column, so they can be fixed upstream."""
    staged = STAGED_ORDERS.read(spark, data_dir)
    return rules.violating_rows(
        staged, rules.constraints(), keys=["stage_id", "order_id"]
    )


def dq_custom_rules(
    spark: SparkSession, data_dir: str, custom_rules: Sequence[rules.Rule] = ()
) -> DataFrame:
    """Validate staged rows against ``custom_rules``, defaulting to the four plausibility rules."""
    return checks.rule_report(
        STAGED_ORDERS.read(spark, data_dir), custom_rules or rules.plausibility_rules()
    )


def daily_volume_check(
    spark: SparkSession, data_dir: str, through: date = LAST_FULL_DAY
) -> DataFrame:
    """Compare each day's order count with its baseline to detect missing or duplicate loads."""
    return volume.daily_volume_check(SOURCE_ORDERS.read(spark, data_dir), through)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, empty and distinct counts and maximum length, as a basis for new rules."""
    return profile.column_profile(SOURCE_ORDERS.read(spark, data_dir))


def key_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the serial key, which indicate missing or deleted orders in an extract."""
    return audits.key_gaps(SOURCE_ORDERS.read(spark, data_dir))


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders resubmitted within ten minutes, which inflate revenue."""
    return audits.duplicate_submissions(SOURCE_ORDERS.read(spark, data_dir))


def reused_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UUIDs shared by multiple orders and the revenue that may be double-counted."""
    return audits.reused_references(SOURCE_ORDERS.read(spark, data_dir))


def repeat_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored repeat customer flag with the order history, by month."""
    return audits.repeat_flag_audit(SOURCE_ORDERS.read(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts within each category, such as those caused by a misplaced decimal point."""
    return audits.amount_outliers(SOURCE_ORDERS.read(spark, data_dir))


def _report_on_source_and_staged(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    source_report, staged_report = (
        report_fn(table.read(spark, data_dir)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (SOURCE_ORDERS, STAGED_ORDERS)
    )
    return source_report.unionByName(staged_report)
