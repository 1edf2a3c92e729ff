"""Base class for streaming jobs: query startup, checkpointing and processing all available input."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermill.session import preferring
from ordermill.sources.storage import Folder

# Without a watermark, state grows with the number of keys. RocksDB keeps it off-heap, changelog checkpointing
# keeps each checkpoint proportional to the batch size, and disabling row count tracking avoids a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that consumes a stream of ``input_schema`` rows and stores its output and checkpoint in ``folder``."""

    input_schema: ClassVar[StructType]

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``, such as '1 minute'.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        # A query copies the session configuration when it starts.
        with preferring(stream.sparkSession, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the job's output."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
