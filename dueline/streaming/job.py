"""Base class for streaming jobs with a dedicated output folder and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dueline.sources.workspace import make_scratch_folder, scratch_scope


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one folder.

    On restart, Spark retries the incomplete micro-batch with the same batch ID. Table writes are atomic
    and idempotent, and a batch depends only on earlier ones, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the input to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, df: DataFrame, batch: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the job's output so far, or ``None`` before its first batch."""

    def writer(self, *sources: DataFrame) -> DataStreamWriter:
        """Build the stream writer for these sources, leaving the trigger to the caller."""
        writer = self.transform(*sources).writeStream.outputMode(self.output_mode)
        return writer.option(
            "checkpointLocation", f"{self.folder}/progress"
        ).foreachBatch(self._on_batch)

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(*sources).trigger(availableNow=True).start().awaitTermination()

    def _on_batch(self, df: DataFrame, batch: int) -> None:
        # Materialize the micro-batch so it can be read repeatedly from the job's own session: the
        # stream's cloned session may have adaptive query execution disabled.
        with scratch_scope():
            path = f"{make_scratch_folder(self.spark, 'batch')}/rows"
            df.write.parquet(path)
            self.store(self.spark.read.schema(df.schema).parquet(path), batch)
