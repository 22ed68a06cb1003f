"""Shared output directory, checkpoint and trigger handling for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start processing ``stream`` in the background, one micro-batch per ``interval``."""
        return self._checkpointed(stream).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink. Batch writes must be idempotent."""
