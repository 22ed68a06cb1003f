"""Detect skewed groups that are too large for one task, and compute boundaries to split them.

As in Spark's range partitioning, sampling is used only to choose the boundaries. The operators
that use them process every row, so their results don't depend on where the boundaries fall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    struct,
)

from undersold.session import SINGLE_TASK_ROWS, materialize, get_setting

CUT_POINTS = "_cut_points"

_GROUP = "_group"
_MAX_SLICES = 65_536
_SLICES_PER_TASK = 16
_SAMPLED_ROWS_PER_SLICE = 32
_SAMPLED_ROWS_PER_TASK = _SLICES_PER_TASK * _SAMPLED_ROWS_PER_SLICE


@dataclass(frozen=True)
class SkewBoundaries:
    """Slice boundaries for skewed groups, capped at ``_MAX_SLICES`` regardless of input size.

    Attributes:
        keys: The grouping columns.
        points: One row per skewed group, with its sorted boundaries, sampled from its own rows.
        slice_rows: The approximate number of rows between consecutive boundaries.
        longest: The maximum number of boundaries in any group.
        has_repeats: Whether a boundary is repeated, meaning duplicates of one row fill a slice.
    """

    keys: Sequence[str]
    points: DataFrame
    slice_rows: int
    longest: int
    has_repeats: bool

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``CUT_POINTS``: the boundaries of the row's group, or null if it isn't split."""
        keyed = df.withColumn(_GROUP, struct(*self.keys))
        return keyed.join(broadcast(self.points), _GROUP, "left").drop(_GROUP)


def find_skew_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewBoundaries | None:
    """Find ``order_by`` values that split each skewed group evenly, or None if there is no skew.

    A slice is a fraction of a shuffle partition, so hash-partitioning slices balances the load.
    Without ``order_by``, only the number of boundaries per group is meaningful.

    ``df`` is scanned once and sampled at a rate high enough for the smallest slices. The sample
    gives an estimate of the row count, and is downsampled if that calls for larger slices.
    """
    spark = df.sparkSession
    single_task_rows = get_setting(spark, SINGLE_TASK_ROWS)
    sample_fraction = _SAMPLED_ROWS_PER_TASK / max(
        single_task_rows, _SAMPLED_ROWS_PER_TASK
    )
    sort_key = struct(*order_by) if order_by else lit(0)
    observation = Observation()
    sample = materialize(
        df.select(struct(*keys).alias(_GROUP), sort_key.alias("point"))
        .sample(fraction=sample_fraction, seed=0)
        .observe(observation, count("*").alias("rows"))
    )
    estimated_rows = observation.get["rows"] / sample_fraction
    if estimated_rows <= single_task_rows:
        return None
    task_rows = max(
        single_task_rows,
        estimated_rows / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    slice_rows = math.ceil(
        max(task_rows / _SLICES_PER_TASK, estimated_rows / _MAX_SLICES)
    )

    stride = min(_SAMPLED_ROWS_PER_SLICE, slice_rows)
    boundaries_df = (
        sample.sample(fraction=min(1.0, stride / slice_rows / sample_fraction), seed=1)
        .withColumn(
            "place", row_number().over(Window.partitionBy(_GROUP).orderBy("point"))
        )
        .filter(col("place") % stride == 0)
        .limit(_MAX_SLICES)
        .groupBy(_GROUP)
        .agg(sort_array(collect_list("point")).alias(CUT_POINTS))
    )
    # Collect to the driver so that every later scan and retry uses the same boundaries.
    collected = boundaries_df.toArrow()
    group_boundaries = collected[CUT_POINTS].to_pylist()
    if not group_boundaries:
        return None
    return SkewBoundaries(
        keys,
        spark.createDataFrame(collected, boundaries_df.schema),
        slice_rows,
        longest=max(map(len, group_boundaries)),
        has_repeats=any(
            a == b for boundaries in group_boundaries for a, b in pairwise(boundaries)
        ),
    )
