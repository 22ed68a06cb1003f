"""Streaming jobs for the change feed, whose records can be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, datediff, lower
from pyspark.sql.streaming import DataStreamWriter

from undersold.functions.dates import utc_date
from undersold.plans.enrich import area_dimension, join_postcode_area
from undersold.session import materialize
from undersold.sources.stored import DEFAULT_BUCKETS, StoredTable
from undersold.streaming.job import StreamingJob
from undersold.updates.changes import (
    ADDED,
    CHANGED,
    DELETED,
    has_status,
    is_valid_change,
)
from undersold.updates.register import SalesRegister

_ACTIVITY_KEY = ("release_date", "region")


class RegisterUpdater(StreamingJob):
    """Applies changes to a stored register, initialized from the full snapshot ``raw_sales``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_sales: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self.register = SalesRegister(spark, folder, buckets)
        self.register.create(raw_sales)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch, _: self.register.apply(batch)
        )


class ReleaseMonitor(StreamingJob):
    """Counts changes by status, and late arrivals, for each release and region.

    A duplicate can arrive any time after the original, so the state retains every ``change_id``.
    Use the RocksDB state store, as ``get_session`` does, to keep that state off the heap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookup: DataFrame,
        late_after_days: int = 7,
    ) -> None:
        super().__init__(spark, folder)
        self._batch_counts = StoredTable(spark, f"{folder}/batch_counts")
        self._areas = area_dimension(lookup)
        self._late_after_days = late_after_days

    def activity(self) -> DataFrame:
        """Return the cumulative counts per release and region."""
        counts = self._batch_counts.read()
        totals = [
            F.sum(name).alias(name) for name in counts.drop(*_ACTIVITY_KEY).columns
        ]
        return counts.groupBy(*_ACTIVITY_KEY).agg(*totals)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Unlike streaming dropDuplicates, an aggregation deduplicates before the shuffle.
        # A change is new if it was first and last seen in the same micro-batch.
        batch_time = col("batch_time")
        delay_days = datediff(utc_date(col("received_at")), "release_date")
        changes = (
            stream.withColumn("batch_time", current_timestamp())
            .groupBy(
                "change_id",
                "release_date",
                "record_status",
                lower("postcode").alias("postcode"),
                (delay_days > self._late_after_days).alias("is_late"),
            )
            .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._count_batch)

    def _count_batch(self, changes: DataFrame, batch_id: int) -> None:
        # State is updated only if the batch is evaluated, so materialize it even on a replay.
        new_changes = materialize(changes.filter("is_new"))
        counts = (
            join_postcode_area(new_changes, self._areas)
            .groupBy(*_ACTIVITY_KEY)
            .agg(
                count_if(has_status(ADDED)).alias("added"),
                count_if(has_status(CHANGED)).alias("changed"),
                count_if(has_status(DELETED)).alias("deleted"),
                count_if(~is_valid_change()).alias("invalid"),
                count_if("is_late").alias("late"),
            )
        )
        self._batch_counts.append(counts, batch_id)
