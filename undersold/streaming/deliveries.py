"""Load sales CSV deliveries as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from undersold.sources.sales_csv import DeliveryLoad, read_load, route_lines
from undersold.streaming.job import StreamingJob


class DeliveryLoader(StreamingJob):
    """Appends a stream's valid lines to a typed table and quarantines the invalid ones.

    Both tables share one file sink, whose log commits each batch atomically and exactly once.
    """

    def tables(self) -> DeliveryLoad:
        """Return the current sales and quarantine tables."""
        return read_load(self.spark, f"{self.folder}/lines")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            route_lines(stream).writeStream.format("parquet").partitionBy("outcome")
        )
        return writer.option("path", f"{self.folder}/lines")
