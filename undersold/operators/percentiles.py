"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. Here the values are
ranked with a ``SplitWindow``, and each percentile is computed from the one or two ranks it needs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from undersold.operators.windows import SplitWindow
from undersold.session import materialize


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute exact percentiles of ``value_col`` alongside other aggregates.

    A percentile p is interpolated linearly at position p * (n - 1) of the sorted values.

    Args:
        df: The input. Rows with the same ``keys`` and ``value_col`` must be exact duplicates.
        keys: The columns to group by.
        value_col: A numeric column. Nulls are excluded from the percentiles.
        percentiles: A mapping from output column name to p, between 0 and 1.
        aggregates: Additional aliased aggregates over ``df``, computed in the same pass.
        weight: A column holding each value's frequency. By default each row counts once.
    """
    frequency = when(col(value_col).isNull(), 0).otherwise(col(weight) if weight else 1)
    window = SplitWindow(
        materialize(df.withColumn("_times", frequency)), keys, [value_col], "_times"
    )
    ranked = window.with_columns(
        {"_upto": window.running_count(), "_total": window.group_count()}
    )

    def value_at(rank: Column) -> Column:
        covers_rank = (col("_upto") - col("_times") <= rank) & (rank < col("_upto"))
        return F.max(when(covers_rank, col(value_col).cast("double")))

    def percentile(p: float) -> Column:
        position = (col("_total") - 1) * float(p)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    percentile_cols = [percentile(p).alias(name) for name, p in percentiles.items()]
    return ranked.groupBy(*keys).agg(*aggregates, *percentile_cols)
