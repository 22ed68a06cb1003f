"""Skew-resistant group aggregations and lookup joins.

Rows with hot keys are never shuffled by key. Instead, they are joined to a broadcast table with
one row per hot key. Hot key detection affects only the query plan, never the result. Each
function scans its input several times, so pass a materialized table or a cheap view of one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 5
_HOT_KEYS_PER_PARTITION = 2


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Estimate from a sample which keys would fill more than half a shuffle partition.

    Returns the keys with a broadcast hint, or None if there are none. Their number is at most
    twice the shuffle partition count, regardless of table size.
    """
    spark = df.sparkSession
    max_keys = _HOT_KEYS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.select(*keys).sample(_SAMPLE_FRACTION, seed=1).groupBy(*keys).count()
    total = counts.agg(F.sum("count")).scalar()
    hot = counts.filter(
        (col("count") >= _MIN_SAMPLE_COUNT) & (col("count") * max_keys > total)
    )
    hot_keys = hot.drop("count").toArrow()
    return broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregate columns to each row. Keys must not be null."""
    keys = list(keys)
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumns(window_exprs)
    hot_df = df.join(hot_keys, keys, "semi")
    hot_aggs = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    non_hot_df = df.join(hot_keys, keys, "anti").withColumns(window_exprs)
    return non_hot_df.unionByName(hot_df.join(broadcast(hot_aggs), keys))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table of any size that has one row per key."""
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "semi"))
    non_hot_df = df.join(hot_keys, keys, "anti").join(lookup, keys, how)
    return non_hot_df.unionByName(
        df.join(hot_keys, keys, "semi").join(hot_lookup, keys, how)
    )
