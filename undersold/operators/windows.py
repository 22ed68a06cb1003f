"""Skew-tolerant window functions.

A standard window sorts each group in a single task. Here, a skewed group is split into
contiguous slices, and the window is evaluated per slice. Each slice gets two halo rows: the
preceding row, carrying the total weight of all earlier rows, and the following row, carrying
the total weight of all later rows. This makes lag, lead and counts match the results over the
whole group, while still shuffling the rows only once.

Computing the halo rows requires an extra scan. If each row needs only one neighbour and no
counts, the boundary rows are replicated as halo rows instead, which avoids that scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    sequence,
    struct,
    when,
)

from undersold.operators.frames import with_costly_column
from undersold.operators.skew import CUT_POINTS, SkewBoundaries, find_skew_boundaries

SLICE = "group_slice"

_WEIGHT = "_weight"
_SIDE = "_side"
_BEFORE, _INSIDE, _AFTER = -1, 0, 1

# Leave gaps between slice IDs so that heavily duplicated rows can be split into chunks.
_SLICE_SPACING = 2**32
_MAX_CHUNK_ROWS = 1_000_000


class SplitWindow:
    """An ascending, nulls-first window that distributes skewed groups across tasks.

    Rows with equal ``keys`` and ``order_by`` values must be exact duplicates. ``rows`` is scanned
    more than once, so prune unused columns and materialize expensive inputs first.

    Args:
        rows: The input DataFrame.
        keys: The partition columns. Null is treated as a regular key value.
        order_by: The columns to sort by within each group.
        weight: A column holding the number of rows each row represents. Defaults to one per row.
        looks_ahead: Set this if each row needs only one neighbour: true selects the next row,
            anything else the previous row. The other neighbour may then be null, and counts
            are unavailable.
        needed: A predicate that is false for groups that need not be shuffled or returned.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        weight: str | None = None,
        looks_ahead: Column | None = None,
        needed: Column | None = None,
    ) -> None:
        self._can_count = looks_ahead is None
        self._window = Window.partitionBy(*keys, SLICE).orderBy(*order_by, _SIDE)
        row_weight = (col(weight) if weight else lit(1)).cast("long")
        weighted = rows.drop(SLICE).withColumn(_WEIGHT, row_weight)
        bounds = find_skew_boundaries(rows, keys, order_by)
        if needed is not None:
            # Filter after skew detection to keep its count cheap and avoid computing keys twice.
            weighted = with_costly_column(weighted, "_needed", needed).filter("_needed")
            weighted = weighted.drop("_needed")
        if bounds is None:
            unsplit_columns = {SLICE: lit(None).cast("long"), _SIDE: lit(_INSIDE)}
            self._rows = weighted.withColumns(unsplit_columns)
        elif self._can_count or bounds.has_repeats:
            self._rows = _add_summary_halos(weighted, bounds, order_by)
        else:
            self._rows = _replicate_boundary_rows(
                weighted, bounds, order_by, looks_ahead
            )

    def lag(self, column: str) -> Column:
        """Return the column's value from the previous row in the group."""
        return F.lag(column).over(self._window)

    def lead(self, column: str) -> Column:
        """Return the column's value from the next row in the group."""
        return F.lead(column).over(self._window)

    def running_count(self) -> Column:
        """Return the group's cumulative weight through the current row (a weighted row number)."""
        return self._weight_up_to(Window.currentRow)

    def group_count(self) -> Column:
        """Return the total weight of the group."""
        return self._weight_up_to(Window.unboundedFollowing)

    def with_columns(self, columns: Mapping[str, Column]) -> DataFrame:
        """Add the given window columns and ``SLICE`` (null for unsplit groups) to the input."""
        evaluated = self._rows.withColumns(dict(columns))
        return evaluated.filter(col(_SIDE) == _INSIDE).drop(_SIDE, _WEIGHT)

    def _weight_up_to(self, frame_end: int) -> Column:
        if not self._can_count:
            raise ValueError("A window that was given looks_ahead can't count rows")
        return F.sum(_WEIGHT).over(
            self._window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def lag_after_filter(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    keep: Column,
) -> DataFrame:
    """Compute lag columns over a filtered ``SplitWindow`` result.

    Reusing the original window's slices avoids a shuffle for lags within a slice. Only the first
    and last row of each slice are then grouped together to propagate values across slice
    boundaries. If the input has no ``SLICE`` column, new slices are computed.

    Args:
        rows: The filtered DataFrame.
        keys: The original window's partition columns, optionally with additional columns.
        order_by: The original window's sort columns.
        columns: A mapping from each output column name to the source column to lag.
        keep: A predicate selecting the rows to return. Other rows only supply lag values.
    """
    if SLICE not in rows.columns:
        window = SplitWindow(rows, keys, order_by)
        lags = {name: window.lag(source) for name, source in columns.items()}
        return window.with_columns(lags).filter(keep).drop(SLICE)

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    is_split = col(SLICE).isNotNull()
    lagged = rows.withColumns(
        {name: F.lag(source).over(slice_window) for name, source in columns.items()}
        | {
            "_opens": is_split & F.lag(SLICE).over(slice_window).isNull(),
            "_closes": is_split & F.lead(SLICE).over(slice_window).isNull(),
        }
    )
    is_first = col("_opens")
    is_last = col("_closes")
    boundary_window = Window.partitionBy(
        *keys, when(~is_first & ~is_last, col(SLICE))
    ).orderBy(*order_by)
    corrected_lags = {
        name: when(is_first, F.lag(source).over(boundary_window)).otherwise(col(name))
        for name, source in columns.items()
    }
    return (
        lagged.filter(keep | is_last)
        .withColumns(corrected_lags)
        .filter(keep)
        .drop("_opens", "_closes", SLICE)
    )


def _replicate_boundary_rows(
    rows: DataFrame,
    bounds: SkewBoundaries,
    order_by: Sequence[str],
    looks_ahead: Column,
) -> DataFrame:
    """Assign rows to slices, replicating each boundary row into both adjacent slices.

    A boundary row belongs to the slice with the neighbour it needs, and is a halo row in the other.
    """
    is_boundary = col("_is_cut")
    offset = col("_step")
    is_primary = ~is_boundary | (offset == looks_ahead.eqNullSafe(True).cast("int"))
    side = when(is_primary, _INSIDE).when(offset == 0, _AFTER).otherwise(_BEFORE)
    return (
        _assign_slices(rows, bounds, order_by)
        .withColumn("_is_cut", get(CUT_POINTS, SLICE).eqNullSafe(struct(*order_by)))
        .withColumn(
            "_step", explode(when(is_boundary, lit([0, 1])).otherwise(lit([0])))
        )
        .select(
            *rows.columns,
            (col(SLICE) + offset).cast("long").alias(SLICE),
            side.alias(_SIDE),
        )
    )


def _add_summary_halos(
    rows: DataFrame, bounds: SkewBoundaries, order_by: Sequence[str]
) -> DataFrame:
    """Assign rows to slices and add weighted halo rows computed from per-slice aggregates.

    A boundary cannot separate exact duplicates. Duplicates that fill at least one slice are
    counted instead of shuffled, then regenerated in chunks.
    """
    sliced = _assign_slices(rows, bounds, order_by).withColumns(
        {
            "_repeated": get(CUT_POINTS, col(SLICE) + 1).eqNullSafe(struct(*order_by)),
            SLICE: col(SLICE).cast("long") * _SLICE_SPACING,
        }
    )
    row = struct(
        *order_by,
        *(name for name in rows.columns if name not in {*bounds.keys, *order_by}),
    )
    summaries = _summarize_slices(
        sliced.filter(col(CUT_POINTS).isNotNull()), bounds, row
    )
    # Filter with explode: a predicate would be pushed into the binary search, doubling each step.
    side_unless_repeated = explode(when(~col("_repeated"), lit([_INSIDE]))).alias(_SIDE)
    regular_rows = sliced.select(*rows.columns, SLICE, side_unless_repeated)
    return regular_rows.unionByName(_expand_slice_summaries(summaries, bounds))


def _assign_slices(
    rows: DataFrame, bounds: SkewBoundaries, order_by: Sequence[str]
) -> DataFrame:
    """Add ``SLICE``, the number of boundaries before each row, using binary search.

    The search is unrolled into projections so that it stays in generated code.
    """
    sort_key = struct(*order_by)
    slice_id = col(SLICE)
    sliced = bounds.attach(rows).withColumn(SLICE, when(col(CUT_POINTS).isNotNull(), 0))
    for power in reversed(range(bounds.longest.bit_length())):
        step = 2**power
        is_past_boundary = get(CUT_POINTS, slice_id + (step - 1)) < sort_key
        sliced = sliced.withColumn(
            SLICE, slice_id + when(is_past_boundary, step).otherwise(0)
        )
    return sliced


def _summarize_slices(
    sliced: DataFrame, bounds: SkewBoundaries, row: Column
) -> DataFrame:
    """Compute each slice's first and last row, weight, and number of duplicates to regenerate."""
    chunk_size = min(bounds.slice_rows, _MAX_CHUNK_ROWS)
    is_repeated = col("_repeated")
    chunk_id = col("piece")
    chunk_ids = sequence(lit(1), ceil(col("rows") / chunk_size))
    num_copies = least(lit(chunk_size), col("rows") - (chunk_id - 1) * chunk_size)
    return (
        sliced.groupBy(*bounds.keys, SLICE, is_repeated)
        .agg(
            F.min(row).alias("first"),
            F.max(row).alias("last"),
            count("*").alias("rows"),
            F.sum(_WEIGHT).alias("weight"),
        )
        .withColumn("piece", explode(when(is_repeated, chunk_ids).otherwise(lit([0]))))
        .withColumns(
            {
                SLICE: col(SLICE) + chunk_id,
                "copies": when(is_repeated, num_copies).otherwise(0).cast("int"),
                "weight": when(
                    is_repeated, num_copies * col("first")[_WEIGHT]
                ).otherwise(col("weight")),
            }
        )
    )


def _expand_slice_summaries(summaries: DataFrame, bounds: SkewBoundaries) -> DataFrame:
    """Expand each slice summary into its two halo rows and any regenerated duplicates."""
    group_window = Window.partitionBy(*bounds.keys).orderBy(SLICE)
    running_weight = F.sum("weight").over(group_window)
    total_weight = F.sum("weight").over(Window.partitionBy(*bounds.keys))
    before = (
        F.lag("last")
        .over(group_window)
        .withField(_WEIGHT, running_weight - col("weight"))
    )
    after = (
        F.lead("first")
        .over(group_window)
        .withField(_WEIGHT, total_weight - running_weight)
    )
    summaries = summaries.withColumns({"before": before, "after": after})
    if bounds.has_repeats:
        # These few rows explode into many, so prevent Spark from coalescing them into one task.
        num_partitions = summaries.sparkSession.sparkContext.defaultParallelism
        summaries = summaries.repartition(num_partitions, *bounds.keys, SLICE)

    side = col(_SIDE)
    sides = concat(lit([_BEFORE, _AFTER]), array_repeat(lit(_INSIDE), "copies"))
    halo = when(side == _BEFORE, col("before")).when(side == _AFTER, col("after"))
    return (
        summaries.withColumn(_SIDE, explode(sides))
        .withColumn("row", halo.otherwise(col("first")))
        .filter(col("row").isNotNull())
        .select(*bounds.keys, "row.*", SLICE, _SIDE)
    )
