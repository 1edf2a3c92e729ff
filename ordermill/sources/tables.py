"""The order tables in a data directory, each stored as a Parquet file or folder named ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schema

# Default as-of timestamp of the source_orders snapshot. Queries can override it.
SOURCE_READ_AT = datetime(2026, 3, 16, tzinfo=UTC)


@dataclass(frozen=True)
class InputTable:
    """A table's name and explicit schema, which avoids reading file footers for schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        # The file stream source accepts a single file only if its path is a glob pattern.
        return read_parquet_stream(
            spark, f"{data_dir}/{{{self.name}.parquet}}", self.schema
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    input_schema: StructType,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, processing any backlog in size-limited micro-batches."""
    # By default Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(input_schema).parquet(path)


SOURCE_ORDERS = InputTable("source_orders", schema.ORDER_SCHEMA)
ORDER_SNAPSHOTS = InputTable("order_snapshots", schema.SNAPSHOT_SCHEMA)
EXTRACT_RUNS = InputTable("extract_runs", schema.RUN_LOG_SCHEMA)
ORDER_CHANGES = InputTable("order_changes", schema.CHANGE_SCHEMA)
CHANGE_COMMITS = InputTable("change_commits", schema.COMMIT_SCHEMA)
STAGED_ORDERS = InputTable("staged_orders", schema.STAGED_SCHEMA)
ORDER_INSERTS = InputTable("order_inserts", schema.INSERT_SCHEMA)
