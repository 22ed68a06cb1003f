"""Per-partition union-find and distributed merging of the resulting forests."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from undersold.llm.arrays import mix64
from undersold.llm.hot_keys import join_lookup, with_group_aggregates
from undersold.llm.scratch import ScratchDirectory

FOREST_SCHEMA = "node long, root long"


def merge_forests(
    forests: DataFrame,
    scratch: ScratchDirectory,
    links_per_task: int = 500_000,
    level: int = 0,
) -> DataFrame:
    """Merge ``node`` and ``root`` rows from any number of union-find forests into one row per node.

    Each root must also be listed as a node of its own tree. When a node has multiple roots, they
    are linked. The links are unioned in partitions of about ``links_per_task``, and the resulting
    forests are merged recursively. Root selection is reseeded at each level, so even a long chain
    shrinks by a constant factor.
    """
    forests = scratch.store(forests.distinct())
    with_min_root = with_group_aggregates(forests, ["node"], chosen=F.min("root"))
    links = (
        with_min_root.filter(col("root") != col("chosen"))
        .select("root", "chosen")
        .distinct()
    )
    links = scratch.store(links)
    num_partitions = ceil(links.count() / links_per_task)
    if not num_partitions:
        return forests
    local_forests = links.repartition(num_partitions).mapInArrow(
        lambda batches: _union_partition(batches, level), FOREST_SCHEMA
    )
    root_mapping = merge_forests(
        local_forests, scratch, links_per_task, level + 1
    ).toDF("root", "merged")
    joined = join_lookup(forests, root_mapping, ["root"], "left")
    roots = joined.select("node", coalesce("merged", "root").alias("root"))
    return scratch.store(roots.distinct())


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise; return the smallest node in each node's component."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


def _union_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack(batch.columns).ravel() for batch in batches]
    endpoints = np.concatenate([np.empty(0, np.int64), *endpoints])
    priorities = mix64(endpoints.view(np.uint64), seed)
    _, first_idx, node_idx = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = nodes[find_roots(len(nodes), node_idx[0::2], node_idx[1::2])]
    yield pa.record_batch({"node": nodes, "root": roots})
