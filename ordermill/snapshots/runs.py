"""Run stamps and the run log.

The log has one row per started extract, with ``run`` and ``finished_at`` (null if interrupted). Its
size is independent of order volume, so stamps are collected and used as literals, which lets Spark
prune other runs' partitions and row groups when planning a scan.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

# A run's start time in UTC. Lexicographic order matches chronological order.
STAMP_FORMAT = "%Y%m%dT%H%M%SZ"


def run_stamp(started_at: datetime | None = None) -> str:
    """Format ``started_at`` (default: now) as a run stamp."""
    return (started_at or datetime.now(UTC)).astimezone(UTC).strftime(STAMP_FORMAT)


def finished_runs(run_log: DataFrame, as_of: datetime | None = None) -> list[str]:
    """Return the stamps of finished runs, oldest first, optionally limited to those finished by ``as_of``."""
    is_finished = (
        isnotnull("finished_at") if as_of is None else col("finished_at") <= as_of
    )
    return sorted(
        row.run for row in run_log.filter(is_finished).select("run").collect()
    )


def latest_unfinished_run(run_log: DataFrame) -> str | None:
    """Return the stamp of the latest unfinished run, if any."""
    return run_log.filter(isnull("finished_at")).agg(F.max("run")).first()[0]


def current_snapshot(
    snapshots: DataFrame, run_log: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows of the latest run finished by ``as_of`` (default: now), or no rows if there is no such run."""
    return snapshots.filter(col("run").isin(finished_runs(run_log, as_of)[-1:]))
