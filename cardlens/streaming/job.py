"""Base class for streaming jobs with a file source and one output version per micro-batch."""

from abc import ABC, abstractmethod
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardlens.session import using_settings
from cardlens.sources.folders import Folder, VersionedOutput

# A query copies the session's settings on start. The lock keeps it from picking up another job's.
_START_LOCK = Lock()


class StreamJob(ABC):
    """Streams Parquet files from ``inbox`` and publishes results to ``output``.

    Each micro-batch is published atomically, with its batch id as the version number. A batch
    replayed after a restart is not published again, so every row counts exactly once.
    """

    input_schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        self.spark = spark
        self.inbox = inbox
        self.versions = VersionedOutput(spark, output)

    def settings(self) -> dict[str, str]:
        """Return session settings that apply only to this job."""
        return {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int, staging: Folder) -> None:
        """Write the output of micro-batch ``batch_id`` to its version's staging folder."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        ``interval`` is the trigger interval, such as ``"1 minute"``. Without one, the job processes
        all available files and stops. A micro-batch reads all new files or the oldest
        ``max_files``. For jobs that require ordered input, set ``max_files`` only if each file's
        rows follow those of the previous file.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _START_LOCK, using_settings(self.spark, self.settings()):
            return (
                self.transform(reader.parquet(self.inbox))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", (self.versions.root / "_checkpoint").path)
                .trigger(**trigger)
                .foreachBatch(self._publish)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # An existing version without this query's marker is not a replay, so publishing will fail.
        marker = f"_stream-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if (self.versions[batch_id] / marker).exists():
            # Spark commits a batch's state only if the batch is computed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.versions.publish(batch_id) as staging:
            self.write_batch(batch_df, batch_id, staging)
            (staging / marker).make()
