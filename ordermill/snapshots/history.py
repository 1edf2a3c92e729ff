"""Track order changes between consecutive finished snapshots.

``runs`` is always the list of finished run stamps, oldest first, including finished runs with no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.functions.numbers import total
from ordermill.functions.times import month_label, order_month
from ordermill.schema import TOTAL_TYPE, TRACKED_COLUMNS
from ordermill.sources.versioned import VersionedTable

MONITORED_COLUMNS = (
    "order_status",
    "customer_rating",
    "is_repeat_customer",
    "delivery_window",
    "customer_name",
)


def order_history(
    snapshots: DataFrame,
    runs: Sequence[str],
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history: one row per order and range of consecutive runs with unchanged ``tracked_columns``.

    ``valid_to_run`` is exclusive, and null for the current version. An order has one row
    per run, so window partitions are small, and all steps share a single shuffle.
    """
    order_window = Window.partitionBy("order_id").orderBy("run_no")
    run_no = col("run_no")
    state = struct(*tracked_columns)

    def is_version_boundary(offset: int) -> Column:
        is_adjacent = lead(run_no, offset).over(order_window) == run_no + offset
        return ~(
            is_adjacent & (lead(state, offset).over(order_window) == state)
        ).eqNullSafe(True)

    last_run_no = when(col("ends"), run_no).otherwise(lead(run_no).over(order_window))
    return (
        _with_run_number(snapshots, runs)
        .select(
            "order_id",
            "run_no",
            *tracked_columns,
            is_version_boundary(-1).alias("starts"),
            is_version_boundary(1).alias("ends"),
        )
        .filter(col("starts") | col("ends"))
        .withColumns(
            {
                "version": count_if("starts").over(order_window).cast("int"),
                "last_run_no": last_run_no,
            }
        )
        .filter("starts")
        .select(
            "order_id",
            "version",
            _run_stamp_at(runs, run_no).alias("valid_from_run"),
            _run_stamp_at(runs, col("last_run_no") + 1).alias("valid_to_run"),
            *tracked_columns,
        )
    )


def extend_history(
    history: DataFrame,
    snapshot: DataFrame,
    run: str,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Merge one new run into an :func:`order_history` without reading earlier snapshots."""
    state = struct(*tracked_columns)
    is_new = isnull("version")
    is_current = ~is_new & isnull("valid_to_run")
    order_window = Window.partitionBy("order_id").orderBy(asc_nulls_last("version"))
    incoming = snapshot.select(
        "order_id", lit(run).alias("valid_from_run"), *tracked_columns
    )

    matches_next = lead(state).over(order_window).eqNullSafe(state)
    merge_columns = {
        "unchanged": is_new
        & lag(when(is_current, state)).over(order_window).eqNullSafe(state),
        "valid_to_run": when(is_current & ~matches_next, run).otherwise(
            col("valid_to_run")
        ),
        "version": row_number().over(order_window),
    }
    merged = history.unionByName(incoming, allowMissingColumns=True).withColumns(
        merge_columns
    )
    return merged.filter("NOT unchanged").drop("unchanged")


def update_history(
    table: VersionedTable, snapshots: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Merge unprocessed runs into the history table and return it. Merged runs can then be expired."""
    if not table.exists():
        table.publish(order_history(snapshots, runs), last_run=max(runs, default=""))
    for run in runs:
        if run > table.latest().facts["last_run"]:
            table.publish(
                extend_history(table.read(), snapshots.filter(col("run") == run), run),
                last_run=run,
            )
    return table.read()


def status_transitions(snapshots: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Return the order count and amount per run and status transition. A null status means the order is absent."""
    order_window = Window.partitionBy("order_id").orderBy("run_no")
    run_no = col("run_no")
    status = col("order_status")

    def build_transition(
        to_run_no: Column, from_status: Column, to_status: Column
    ) -> Column:
        return struct(
            to_run_no.alias("run_no"),
            from_status.alias("from_status"),
            to_status.alias("to_status"),
        )

    adjacent_run_columns = {
        "was": when(
            lag(run_no).over(order_window) == run_no - 1, lag(status).over(order_window)
        ),
        "stays": lead(run_no).over(order_window) == run_no + 1,
    }
    entry_transition = build_transition(run_no, col("was"), status)
    delete_transition = build_transition(run_no + 1, status, lit(None).cast("string"))
    transitions = when(col("stays"), array(entry_transition)).otherwise(
        array(entry_transition, delete_transition)
    )
    return (
        _with_run_number(snapshots, runs)
        .withColumns(adjacent_run_columns)
        .select("order_amount", inline(transitions))
        .filter(run_no.between(1, len(runs) - 1))
        .groupBy("run_no", "from_status", "to_status")
        .agg(count("*").alias("orders"), F.sum("order_amount").alias("amount"))
        .select(
            _run_stamp_at(runs, run_no).alias("run"),
            "from_status",
            "to_status",
            "orders",
            "amount",
        )
    )


def revenue_restatement(snapshots: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Return delivered order count and revenue per run and month, with the change from the previous run."""
    monthly_totals = (
        _with_run_number(snapshots.filter(col("order_status") == "delivered"), runs)
        .groupBy("run_no", order_month().alias("month"))
        .agg(
            struct(
                count("*").alias("orders"), F.sum("order_amount").alias("revenue")
            ).alias("figures")
        )
    )
    order_count, prev_order_count = (
        zeroifnull(F.sum(f"{side}.orders")) for side in ("now", "before")
    )
    revenue, prev_revenue = (total(f"{side}.revenue") for side in ("now", "before"))
    has_prev_run = col("run_no") > 0
    restated = (
        _align_with_previous_run(monthly_totals, "figures", runs)
        .groupBy("run_no", "month")
        .agg(
            order_count.alias("orders"),
            revenue.alias("revenue"),
            when(has_prev_run, order_count - prev_order_count).alias("order_change"),
            when(has_prev_run, revenue - prev_revenue)
            .cast(TOTAL_TYPE)
            .alias("revenue_change"),
        )
    )
    labels = [
        _run_stamp_at(runs, col("run_no")).alias("run"),
        month_label("month").alias("month"),
    ]
    return restated.select(*labels, *restated.columns[2:])


def drift(
    snapshots: DataFrame,
    runs: Sequence[str],
    watched: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Measure the distribution drift of each ``watched`` column since the previous run.

    ``distance`` is the total variation distance, from 0 to 1, or null if either run is empty. It is
    summed as integers over a common denominator, so the result does not depend on summation order.
    """
    numbered = _with_run_number(snapshots, runs)
    run_no = col("run_no")
    counts_by_run = dict(numbered.groupBy("run_no").count().collect())
    row_counts = lit([counts_by_run.get(i, 0) for i in range(len(runs))]).cast(
        "array<decimal(15,0)>"
    )
    row_count = get(row_counts, run_no)
    prev_row_count = get(row_counts, run_no - 1)

    unpivoted = posexplode(
        array(*(col(name).cast("string") for name in watched))
    ).alias("column_no", "value")
    value_counts = (
        _align_with_previous_run(
            numbered.select("run_no", unpivoted, lit(1).alias("one")), "one", runs
        )
        .filter(run_no > 0)
        .groupBy("run_no", "column_no", "value")
        .agg(count("now").alias("now"), count("before").alias("before"))
    )
    # Emit a row for each run and column even when both compared runs are empty.
    expected_keys = snapshots.sparkSession.range(1, len(runs), numPartitions=1).select(
        col("id").cast("int").alias("run_no"),
        explode(lit(list(range(len(watched))))).alias("column_no"),
    )
    abs_diff_sum = F.sum(F.abs(col("now") * prev_row_count - col("before") * row_count))
    distance = try_divide(
        abs_diff_sum.cast("double"), (row_count * prev_row_count * 2).cast("double")
    )
    return (
        value_counts.unionByName(expected_keys, allowMissingColumns=True)
        .groupBy("run_no", "column_no")
        .agg(
            _run_stamp_at(runs, run_no).alias("run"),
            get(lit(list(watched)), "column_no").alias("column_name"),
            _run_stamp_at(runs, run_no - 1).alias("previous_run"),
            F.round(distance, 9).alias("distance"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
        )
        .drop("run_no", "column_no")
    )


def _run_stamps_array(runs: Sequence[str]) -> Column:
    return lit(list(runs)).cast("array<string>")


def _run_stamp_at(runs: Sequence[str], run_no: Column) -> Column:
    return get(_run_stamps_array(runs), run_no)


def _with_run_number(snapshots: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Filter to ``runs`` and add ``run_no``, the run's zero-based index in that list."""
    run_no = array_position(_run_stamps_array(runs), col("run")).cast("int") - 1
    return snapshots.filter(col("run").isin(list(runs))).withColumn("run_no", run_no)


def _align_with_previous_run(
    df: DataFrame, metric_column: str, runs: Sequence[str]
) -> DataFrame:
    """Emit ``metric_column`` as ``now`` for its own run and as ``before`` for the next run, avoiding a self-join."""
    is_shifted = col("_ahead") == 1
    aligned_columns = {
        "run_no": col("run_no") + col("_ahead"),
        "now": when(~is_shifted, col(metric_column)),
        "before": when(is_shifted, col(metric_column)),
    }
    aligned = df.withColumn("_ahead", explode(lit([0, 1]))).withColumns(aligned_columns)
    return aligned.filter(col("run_no") < len(runs)).drop("_ahead", metric_column)
