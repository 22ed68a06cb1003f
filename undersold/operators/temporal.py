"""Lag over a versioned table whose rows are each valid for a range of numbered editions.

Replicating a group for every edition would amplify skew, since the largest groups change in
every edition. Instead, all versions are linked once, and adjacent rows are paired in the editions
where both are valid. A row is replicated only for editions in which its neighbour is missing, to
pair it with the row on the other side of the gap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from undersold.operators.joins import Dimension
from undersold.operators.windows import SLICE, SplitWindow
from undersold.session import stage

# Inclusive bounds of the edition range in which a row is valid.
FIRST, LAST = "first_edition", "last_edition"


def editions() -> Column:
    """Return the array of editions in which a row is valid."""
    return sequence(FIRST, LAST)


def lag_over_editions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], wanted: Column
) -> DataFrame:
    """Pair each row matching ``wanted`` with every row that directly precedes it in some edition.

    Args:
        rows: Input with ``FIRST`` and ``LAST`` columns, scanned several times. Rows with the same
            ``keys`` and ``order_by`` must not have overlapping edition ranges.
        keys: The non-null grouping columns.
        order_by: The columns to sort by within a group.
        wanted: A predicate for the rows to return. Other rows serve only as predecessors.

    Returns:
        Each row with its predecessor in the ``previous`` struct, and its edition range narrowed
        to editions in which that pairing holds.
    """
    needs_lookahead = ~wanted.eqNullSafe(True)
    window = SplitWindow(rows, keys, [*order_by, FIRST], None, needs_lookahead)

    # Lag each field separately: a whole struct would be built before the shuffle and double it.
    def adjacent_row(
        offset_fn: Callable[[str], Column], columns: Sequence[str]
    ) -> Column:
        return when(
            offset_fn(FIRST).isNotNull(),
            struct(*(offset_fn(c).alias(c) for c in columns)),
        )

    prev_row = adjacent_row(window.lag, rows.columns)
    next_row = adjacent_row(window.lead, [FIRST, LAST])
    linked = window.with_columns({"previous": prev_row, "_next": next_row})
    # A wanted row at the end of a slice has no lead value, so a gap may follow it in any edition.
    is_slice_end = col(SLICE).isNotNull() & col("_next").isNull()
    linked = linked.withColumns(
        {
            "_asks": when(wanted, _editions_without_neighbour("previous")),
            "_gives": when(is_slice_end, editions()).otherwise(
                _editions_without_neighbour("_next")
            ),
        }
    )
    has_gap_before = array_size("_asks") > 0
    has_gap_after = array_size("_gives") > 0
    linked = stage(
        linked.filter(wanted | has_gap_after).drop("_next", SLICE), "linked-versions"
    )

    overlap = {
        FIRST: greatest(FIRST, f"previous.{FIRST}"),
        LAST: least(LAST, f"previous.{LAST}"),
    }
    adjacent_pairs = linked.filter(wanted & col("previous").isNotNull()).withColumns(
        overlap
    )
    adjacent_pairs = adjacent_pairs.filter(col(FIRST) <= col(LAST)).select(
        *rows.columns, "previous"
    )

    # Within an edition, the rows on either side of a gap are adjacent among these exploded rows.
    def explode_editions(df: DataFrame, editions_col: str) -> DataFrame:
        is_predecessor = lit(editions_col == "_gives").alias("_is_giving")
        return df.select(
            *rows.columns, explode(editions_col).alias("_edition"), is_predecessor
        )

    groups_with_gaps = Dimension.computed(
        linked.filter(has_gap_before).select(*keys).distinct(), keys
    )
    predecessors = groups_with_gaps.screened().join(
        linked.filter(has_gap_after), "left_semi"
    )
    gap_edges = stage(
        explode_editions(linked, "_asks").union(
            explode_editions(predecessors, "_gives")
        ),
        "gap-edges",
    )
    gap_window = SplitWindow(gap_edges, [*keys, "_edition"], [*order_by, "_is_giving"])
    gap_pairs = gap_window.with_columns(
        {"previous": adjacent_row(gap_window.lag, rows.columns)}
    )
    gap_pairs = gap_pairs.filter(~col("_is_giving") & col("previous").isNotNull())
    gap_pairs = gap_pairs.select(*rows.columns, "previous", "_edition")
    gap_pairs = gap_pairs.withColumns(dict.fromkeys(overlap, col("_edition"))).drop(
        "_edition"
    )
    return adjacent_pairs.unionByName(gap_pairs)


def _editions_without_neighbour(neighbour: str) -> Column:
    """Return the editions in which a row is valid but its neighbour is not.

    The result is null if there are no such editions or the row has no neighbour.
    """
    first = col(neighbour)[FIRST]
    last = col(neighbour)[LAST]
    gap_editions = F.filter(editions(), lambda edition: ~edition.between(first, last))
    return when((first > col(FIRST)) | (last < col(LAST)), gap_editions)
