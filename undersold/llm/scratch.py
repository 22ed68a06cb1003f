"""Materialization of intermediate tables in a scratch directory shared by all executors.

Materialized tables survive executor loss, are compressed, and support column pruning.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from undersold.session import scratch_folder, scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes each, so the writer must check the row group size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with _temporarily_enable_conf(spark, _SHUFFLE_CLEANUP_KEY):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result that remains in the shared scratch directory for the caller to read."""
    return materialize_table(df, scratch_path(df.sparkSession, label))


class ScratchDirectory(ExitStack):
    """Temporary directory for one computation's tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__()
        self._folder = self.enter_context(scratch_folder(spark, label))
        self._numbers = count()

    def new_path(self) -> str:
        """Return an unused path in the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse until the ``with`` block exits."""
        return materialize_table(df, self.new_path())


@contextmanager
def _temporarily_enable_conf(spark: SparkSession, key: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(key, previous_value)
