"""Base class for file-based streaming jobs.

Arbitrarily late rows must still be processed, so no watermark could ever expire these jobs' state. They keep it in
tables on shared storage instead of in executor state stores. Spark replays an interrupted micro-batch with the same
batch ID, and the tables apply each ID exactly once, so a restart neither loses nor duplicates data.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Process a backlog in micro-batches of about this size, so that a failure reprocesses only one of them.
MAX_BYTES_PER_BATCH = 16 * 2**30


class FileStreamJob(ABC):
    """Streams Parquet files from ``inbox`` and stores its tables and streaming checkpoint in ``folder``."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, schema: StructType
    ):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.schema = schema

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(
        self, interval: str | None = None, batch_bytes: int = MAX_BYTES_PER_BATCH
    ) -> StreamingQuery:
        """Start or resume the stream, triggering every ``interval``. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(self.inbox)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(str(batch_id), batch_df)
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, batch_bytes: int = MAX_BYTES_PER_BATCH) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(batch_bytes=batch_bytes).awaitTermination()
