"""Report output: write full reports as tables and preview their first rows in the job log."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ordermill.session import map_concurrently
from ordermill.sources.storage import Folder, write_table

MAX_DISPLAY_ROWS = 100

log = logging.getLogger(__name__)


def render(report: DataFrame, shown_rows: int = MAX_DISPLAY_ROWS) -> str:
    """Format the first rows of a report as aligned text, with a notice if the output is truncated."""
    rows = report.take(shown_rows + 1)
    lines = [
        report.columns,
        *(
            ["NULL" if cell is None else str(cell) for cell in row]
            for row in rows[:shown_rows]
        ),
    ]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    text = "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)
    return (
        text
        if len(rows) <= shown_rows
        else f"{text}\n(only the first {shown_rows} rows are shown)"
    )


def log_reports(spark: SparkSession, reports: Mapping[str, DataFrame]) -> None:
    """Compute the reports concurrently and log each under its name, in input order."""
    for name, text in zip(
        reports, map_concurrently(spark, render, reports.values()), strict=True
    ):
        log.info("%s\n%s", name, text)


def store_reports(
    reports: Mapping[str, DataFrame], folder: Folder
) -> dict[str, DataFrame]:
    """Write the reports concurrently as new tables under ``folder`` and return those tables.

    Files do not preserve row order, so a ``report_order`` column is added for :func:`in_report_order`.
    """

    def write_report(name: str) -> DataFrame:
        return write_table(
            reports[name].withColumn("report_order", monotonically_increasing_id()),
            folder / name,
        )

    return dict(
        zip(reports, map_concurrently(folder.spark, write_report, reports), strict=True)
    )


def in_report_order(stored_report: DataFrame) -> DataFrame:
    """Restore a stored report's original row order and drop the ``report_order`` column."""
    return stored_report.orderBy("report_order").drop("report_order")


def store_and_log(reports: Mapping[str, DataFrame], folder: Folder) -> None:
    """Write the reports with :func:`store_reports`, then log the output path and a preview of each."""
    stored_reports = store_reports(reports, folder)
    log.info("These reports are stored in full in %s", folder.path)
    log_reports(
        folder.spark,
        {name: in_report_order(report) for name, report in stored_reports.items()},
    )
