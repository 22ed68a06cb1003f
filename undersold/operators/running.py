"""Running totals over a whole table, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from undersold.session import Stage


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], stage: Stage, **values: Column
) -> DataFrame:
    """Add the sums of ``values`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned, then persisted by ``stage`` to keep the ranges stable. Only one
    subtotal per range is combined across partitions and broadcast.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = preceding_ranges.partitionBy("_range").orderBy(*order_by)
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in values)
    )
    joined = partitioned.join(
        broadcast(subtotals.select("_range", offsets.alias("_sums"))), "_range"
    )
    totals = {
        name: coalesce(F.sum(value).over(preceding_rows), lit(0))
        + coalesce(col("_sums")[name], lit(0))
        for name, value in values.items()
    }
    return joined.withColumns(totals).drop("_range", "_sums")
