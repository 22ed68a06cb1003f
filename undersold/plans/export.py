"""Export the cleaned sales register, globally sorted by address and then by history order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, spark_partition_id

from undersold.operators.joins import Dimension
from undersold.operators.running import with_exclusive_prefix_sums
from undersold.plans.sales import ADDRESS_KEY, HISTORY_ORDER
from undersold.session import materialize

# Spark part file names contain the task number, followed by a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*c(\d+)\."


def write_sorted_sales(sales: DataFrame, path: str) -> None:
    """Write cleaned sales to a new directory, globally sorted across the numbered part files."""
    # The source partition ID breaks ties so the range partitioner can split many identical rows.
    with_partition_id = sales.withColumn("_origin", spark_partition_id())
    with_partition_id.orderBy(*ADDRESS_KEY, *HISTORY_ORDER, "_origin").drop(
        "_origin"
    ).write.parquet(path)


def read_sorted_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted export and add ``position``, the 1-based global row number.

    The position is derived from the row's index within its file and the row counts of preceding
    files, which avoids shuffling the rows or numbering them in a single task.
    """
    sales = spark.read.parquet(path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_order = [
        regexp_extract("file_name", _PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    ]
    row_counts = sales.groupBy("file_name").count()
    offsets = with_exclusive_prefix_sums(
        row_counts, file_order, materialize, offset=col("count")
    ).drop("count")
    return (
        Dimension.computed(offsets, ["file_name"])
        .join(sales, "inner")
        .withColumn("position", col("offset") + col("row_index") + 1)
        .drop("file_name", "row_index", "offset")
    )
