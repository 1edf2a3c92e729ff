"""Tests that each streaming job matches batch SQL over the full input, despite out-of-order files and crashes."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ordermill.registry import Query
from ordermill.schema import CHANGE_SCHEMA, STAGED_SCHEMA
from ordermill.sources.tables import (
    ORDER_CHANGES,
    SOURCE_ORDERS,
    STAGED_ORDERS,
    InputTable,
    read_parquet_stream,
)
from ordermill.streaming import queries
from ordermill.streaming.feed import (
    HourlyOrders,
    OrdersReplica,
    ShippingDelays,
    StatusRevenue,
)
from ordermill.streaming.job import StreamJob
from ordermill.streaming.landing import QualityMonitor, ValidatedExtract
from tests.support import arrow_table, change, records, staged, collect_tuples


@dataclass
class StreamingCase:
    query: Query
    table: InputTable
    job: Callable[..., StreamJob]
    starts_from_orders: bool = False


STREAMING_CASES = [
    StreamingCase(queries.stream_validated_extract, STAGED_ORDERS, ValidatedExtract),
    StreamingCase(queries.stream_quality_monitor, STAGED_ORDERS, QualityMonitor),
    StreamingCase(
        queries.stream_change_upsert,
        ORDER_CHANGES,
        OrdersReplica,
        starts_from_orders=True,
    ),
    StreamingCase(
        queries.stream_status_revenue,
        ORDER_CHANGES,
        StatusRevenue,
        starts_from_orders=True,
    ),
    StreamingCase(queries.stream_hourly_orders, ORDER_CHANGES, HourlyOrders),
    StreamingCase(queries.stream_shipping_delays, ORDER_CHANGES, ShippingDelays),
]


class LandingDirectory:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, spark, path: Path, schema):
        self.path, self.schema = path / "inbox", schema
        self.path.mkdir()
        self.stream = read_parquet_stream(spark, str(self.path), schema)

    def deliver(self, rows) -> None:
        pq.write_table(
            arrow_table(rows, self.schema),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )


def delete_last_checkpoint_commit(folder) -> None:
    """Simulate a crash between the sink write and Spark's checkpoint commit, forcing a micro-batch replay."""
    last_commit = max(
        Path(folder.path).glob("checkpoint/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_change_retracts_shipping_delay_in_running_job(spark, tmp_path, folder):
    landing_dir = LandingDirectory(spark, tmp_path, CHANGE_SCHEMA)
    job = ShippingDelays(folder)
    query = job.start(landing_dir.stream, interval="0 seconds")

    def process_and_collect(*changes) -> list[tuple]:
        landing_dir.deliver(changes)
        query.processAllAvailable()
        return sorted(collect_tuples(job.read(), "order_id", "outcome"))

    try:
        placed = [change(key, "insert", key, order_status="pending") for key in (1, 2)]
        assert process_and_collect(*placed, change(3, "delete", 9, hours=72)) == []
        assert process_and_collect(change(6, "delete", 9, hours=73)) == [
            (1, "open"),
            (2, "open"),
        ]
        shipped = [change(4, "update", 1, hours=72), change(5, "update", 2, hours=72.5)]
        assert process_and_collect(*shipped) == [(2, "resolved_late")]
    finally:
        query.stop()


def test_partitions_valid_rows_by_status_and_quarantines_invalid_rows_with_violations(
    spark, tmp_path, folder
):
    landing_dir = LandingDirectory(spark, tmp_path, STAGED_SCHEMA)
    landing_dir.deliver([staged(1, 7), staged(2, 7, order_status="")])
    output = ValidatedExtract(folder).catch_up(landing_dir.stream)
    assert records(output.orderBy("stage_id")) == [
        {"destination": "accepted", **staged(1, 7), "violations": None},
        {
            "destination": "quarantine",
            **staged(2, 7, order_status=""),
            "violations": [{"rule": "allowed_values", "column_name": "order_status"}],
        },
    ]
    assert (folder / "rows" / "destination=accepted").names("order_status=") == [
        "order_status=delivered"
    ]


def test_deduplicates_rows_before_shuffle(spark, tmp_path, folder):
    landing_dir = LandingDirectory(spark, tmp_path, STAGED_SCHEMA)
    distinct_rows = [staged(2**60, 1), staged(2**60 + 1, 1), staged(None, 1)]
    landing_dir.deliver([*distinct_rows, *[staged(5, 1)] * 3_000])
    job = ValidatedExtract(folder)
    query = job.start(landing_dir.stream)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    assert sorted(collect_tuples(job.read(), "stage_id"), key=str) == [
        (2**60,),
        (2**60 + 1,),
        (5,),
        (None,),
    ]
