"""Small streaming aggregations (a few rows per day) that are rewritten in full after every micro-batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermill.sources.storage import Folder, empty_dataframe
from ordermill.sources.versioned import VersionedTable
from ordermill.streaming.job import StreamJob


class StoredSummary(StreamJob):
    """Maintains an aggregation in the state store and publishes it after each micro-batch.

    Replays are idempotent: a batch rerun after a restart starts from the same state and publishes the same rows.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = VersionedTable(folder / "summary")

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def present(self, aggregated: DataFrame) -> DataFrame:
        """Transform the aggregation result into output rows. Overrides may use any batch operation."""
        return aggregated

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def publish_batch(aggregated: DataFrame, batch_id: int) -> None:
            self._table.refresh(self.present(aggregated), batch_id=batch_id)

        return (
            self.aggregate(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(publish_batch)
        )

    def read(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return self.present(
            self.aggregate(empty_dataframe(self.folder.spark, self.input_schema))
        )
