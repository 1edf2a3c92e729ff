"""Streaming jobs that validate and monitor staged orders."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.times import utc_day
from ordermill.quality import rules
from ordermill.schema import STAGED_SCHEMA
from ordermill.sources.storage import PARQUET_OPTIONS, Folder, empty_dataframe
from ordermill.streaming.job import StreamJob
from ordermill.streaming.repeats import deduplicate_by_key
from ordermill.streaming.summary import StoredSummary


class ValidatedExtract(StreamJob):
    """Deduplicates staged rows, appends valid ones partitioned by status, and quarantines the rest.

    The two outputs are the ``destination=accepted`` and ``destination=quarantine`` partitions of one
    file sink, whose metadata log commits each batch to both atomically. The only state is the set of
    ``stage_id`` values seen.
    """

    input_schema = STAGED_SCHEMA

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._output = folder / "rows"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        routed = _route_rows(deduplicate_by_key(stream, "stage_id"))
        sink = routed.writeStream.format("parquet").partitionBy(
            "destination", "order_status"
        )
        return sink.options(**PARQUET_OPTIONS, path=self._output.path)

    def read(self) -> DataFrame:
        """Read both outputs as one DataFrame with ``destination``, the staged columns and ``violations``."""
        routed = _route_rows(empty_dataframe(self.folder.spark, self.input_schema))
        if self._output.exists():
            routed = self.folder.spark.read.schema(routed.schema).parquet(
                self._output.path
            )
        restored = routed.withColumn(
            "order_status", coalesce("order_status", "quarantined_status")
        )
        return restored.select("destination", *self.input_schema.names, "violations")


class QualityMonitor(StoredSummary):
    """Runs the extract's data quality checks on every staged row and reports pass/fail per UTC arrival date."""

    input_schema = STAGED_SCHEMA

    def aggregate(self, stream: DataFrame) -> DataFrame:
        # Streaming aggregations do not support distinct counts, so group by each unknown status instead.
        unknown_status = when(rules.valid_status().broken, col("order_status"))
        null_count = sum(rule.broken.cast("int") for rule in rules.not_null_rules())
        return stream.groupBy(
            utc_day("received_at").alias("received_date"),
            unknown_status.alias("unknown"),
        ).agg(
            F.count("*").alias("row_count"),
            F.sum(null_count).alias("null_values"),
            count_if(rules.valid_amount().broken).alias("negative_amounts"),
            count_if(rules.valid_rating().broken).alias("bad_ratings"),
        )

    def present(self, aggregated: DataFrame) -> DataFrame:
        violation_counts = {
            "null_values": F.sum("null_values"),
            "negative_amounts": F.sum("negative_amounts"),
            "invalid_statuses": F.count("unknown"),
            "bad_ratings": F.sum("bad_ratings"),
        }
        return aggregated.groupBy("received_date").agg(
            F.sum("row_count").alias("row_count"),
            *(count.alias(name) for name, count in violation_counts.items()),
            reduce(
                operator.and_, (count == 0 for count in violation_counts.values())
            ).alias("passed"),
        )


def _route_rows(staged_orders: DataFrame) -> DataFrame:
    """Add each row's ``destination`` and, for quarantined rows, its ``violations``.

    A quarantined row's status can be any string, so it is moved to a separate column to keep it out of partition paths.
    """
    validation_rules = rules.insert_rules()
    destination = when(rules.violates_any(validation_rules), "quarantine").otherwise(
        "accepted"
    )
    is_quarantined = col("destination") == "quarantine"
    status = col("order_status")
    return staged_orders.withColumn("destination", destination).withColumns(
        {
            "violations": when(is_quarantined, rules.violations(validation_rules)),
            "quarantined_status": when(is_quarantined, status),
            "order_status": when(~is_quarantined, status),
        }
    )
