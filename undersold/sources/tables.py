"""Readers for the input tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(table_path(input_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read an input table as a stream, picking up files as they are added to it."""
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    return spark.readStream.schema(schema).parquet(table_path(input_dir, f"{{{name}}}"))


def read_documents(
    spark: SparkSession, path: str, id_column: str, text_column: str
) -> DataFrame:
    """Read saved responses or pages: a table if ``path`` ends in ``.parquet``, else text files.

    Each text file is one document. Its modification time is used as ``fetched_at``, and the hash
    of its path as its id.
    """
    if is_table_path(path):
        return spark.read.parquet(path)
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias(id_column),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("_metadata.file_path").alias("url"),
        col("value").alias(text_column),
    )
