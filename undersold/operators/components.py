"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each step merges every node into the minimum node of its neighbourhood, under a new random
ordering. The graph shrinks by a constant factor per step in expectation, so even long chains
take a logarithmic number of steps. No neighbourhood or component is ever collected in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from undersold.operators.joins import Dimension
from undersold.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns:
        Every ``node`` that has an edge to another, with the ``smallest`` node and the ``size``
        of its component.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    labels = edges.limit(0).toDF("node", "leader")
    leader_maps = []
    while not edges.isEmpty():
        leader_map = Dimension.computed(
            _choose_leaders(edges, step=len(leader_maps)), ["node"]
        )
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leader_map), "b", leader_map)
        )
        leader_maps.append(leader_map)

    # Compose the mappings in reverse, so each join is only as large as the graph at that step.
    if leader_maps:
        resolved = leader_maps.pop()
        for leader_map in reversed(leader_maps):
            resolved = Dimension.computed(
                _relabel_nodes(leader_map.table, "leader", resolved), ["node"]
            )
        labels = resolved.table
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return (
        Dimension.computed(component_stats, ["leader"])
        .join(labels, "inner")
        .drop("leader")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    # A checkpoint would keep Spark's size estimate, whose digit count multiplies with every step.
    return stage(ordered.filter(col("a") != col("b")).distinct(), "edges")


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum node of its neighbourhood under this step's ordering.

    Step 0 uses the natural node order, which immediately collapses stars centred on a minimum.
    """

    def sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(step), node_col) if step else lit(0)
        return struct(priority.alias("lot"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, leader_map: Dimension) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmapped nodes unchanged."""
    other_cols = df.drop(node_col).columns
    keyed = df.select(struct(*other_cols).alias("kept"), col(node_col).alias("node"))
    joined = leader_map.join(keyed, costly=True)
    return joined.select("kept.*", coalesce("leader", "node").alias(node_col))
