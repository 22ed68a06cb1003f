"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that match on a band share a bucket. Each bucket's pivot is the member with the largest
   sum of bucket sizes. Buckets with the same pivot form one candidate group, so the many buckets
   of a duplicate cluster reduce to a few groups.
3. A task compares the full shingle sets within a candidate group and unions the similar ones. It
   skips nodes that are already connected, and emits a row per node rather than per pair.
4. A large group is first compared in slices, each including the pivot. If several components
   remain, shingle counts prune the nodes that can't match any in another component, and the rest
   are compared across slices. Every LSH candidate is therefore resolved exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from undersold.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from undersold.llm.batches import iter_text_blocks, iter_group_aligned_blocks
from undersold.llm.corpus import DOCUMENT_KEY, join_document_results, select_keyed_texts
from undersold.llm.hot_keys import join_lookup, with_group_aggregates
from undersold.llm.scratch import ScratchDirectory, keep
from undersold.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from undersold.llm.union_find import FOREST_SCHEMA, merge_forests

_SKETCHES_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, digest binary, buckets array<long>"
)
_SHINGLES_SCHEMA = "shingle long, node long, label long"
_TILE_KEY = ["pivot", "tile"]
_SKETCH_BATCH_SIZE = 1024
# Fixed overhead added to a node's shingle count, which limits the number of short texts per slice.
_NODE_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        percent: The minimum Jaccard similarity, in percent, for two shingle sets to match.
        bands, band_rows: LSH banding parameters. A pair with similarity ``s`` shares no band with
            probability about ``(1 - s ** band_rows) ** bands``: by default under one in two
            million at 80%. A lower ``percent`` needs fewer rows per band.
        slice_weight: Roughly how many shingles a task compares at once. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    slice_weight: int = 300_000

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.percent,
            self.bands,
            self.band_rows,
            self.slice_weight,
        )
        if min(sizes) < 1 or self.percent > 100:
            raise ValueError("Sizes must be positive, and percent at most 100")

    def reached(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ):
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents that are near-duplicates, directly or transitively.

    Returns:
        One row per input row: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the
        minimum ID in its group) and ``representative``, true for one ID and text per group.
        Texts that are null or contain no words match nothing. Duplicate rows get the same result.
        A row with a null ID is matched normally, but is the representative only if its group has
        no IDs. Texts are never truncated, other columns are ignored, and empty input returns no
        rows.
    """
    texts = select_keyed_texts(docs)
    # Sorts by ID with nulls last, and includes the document key to identify the selected row.
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        sketches = texts.mapInArrow(
            lambda batches: _compute_sketches(batches, config), _SKETCHES_SCHEMA
        )
        sketches = scratch.store(sketches)
        nonempty_sketches = sketches.filter(col("n_shingles") > 0)
        nodes = nonempty_sketches.groupBy("digest", "n_shingles").agg(
            F.min(sort_key).alias("first"), first("buckets").alias("buckets")
        )
        nodes = scratch.store(nodes.withColumn("node", monotonically_increasing_id()))

        roots = _find_connected_components(texts, nodes, config, scratch)
        connected_nodes = scratch.store(
            roots.join(nodes.select("node", "digest", "first"), "node")
        )
        representatives = with_group_aggregates(
            connected_nodes, ["root"], leader=F.min("first")
        )
        representatives = nodes.join(
            representatives.select("digest", "leader"), "digest", "left"
        ).select("digest", coalesce("leader", "first").alias("leader"))
        empty_sketches = sketches.filter(col("n_shingles") == 0).withColumn(
            "leader", sort_key
        )
        groups = join_lookup(
            nonempty_sketches, representatives, ["digest"]
        ).unionByName(empty_sketches)
        groups = groups.select(
            *DOCUMENT_KEY,
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            (col("leader") == sort_key).alias("representative"),
        )
        return keep(groups, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per group from ``near_duplicate_groups``, preserving all columns."""
    groups = near_duplicate_groups(docs, config)
    representative_keys = (
        groups.filter("representative").select(*DOCUMENT_KEY).distinct()
    )
    return join_document_results(
        docs, representative_keys, "semi", distinct=True
    ).select("document.*")


def _find_connected_components(
    texts: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to another."""
    members = _build_candidate_groups(nodes, config, scratch)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    candidate_nodes = candidate_nodes.select(
        "first.doc_id", "first.text_key", "node"
    ).hint("shuffle_hash")
    texts = join_document_results(texts, candidate_nodes, "inner").select(
        "node", "document.text"
    )
    texts = scratch.store(texts.dropDuplicates(["node"]))

    node_slice, all_slices = _slice_arrays(col("slices"))
    tile = explode(when(col("node") == col("pivot"), all_slices).otherwise(node_slice))
    tiles = members.select(
        "pivot", "node", col("node").alias("label"), tile.alias("tile")
    )
    roots = merge_forests(_compare_tiles(tiles, texts, config), scratch)

    unresolved = _find_unresolved_members(
        members.filter(col("slices") > 1), roots, texts, config, scratch
    )
    if unresolved.isEmpty():
        return roots
    cross_component_roots = _compare_tiles(
        _build_cross_component_tiles(unresolved, config), texts, config
    )
    return merge_forests(roots.unionByName(cross_component_roots), scratch)


def _build_candidate_groups(
    nodes: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return a row per ``node`` and candidate group (``pivot``), with the group's slice count."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    entries = with_group_aggregates(entries, ["bucket"], size=count("*")).filter(
        col("size") > 1
    )
    entries = entries.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    entries = scratch.store(entries.join(nodes.select("node", "n_shingles"), "node"))
    pivot = max_by("node", struct("company", "node"))
    members = with_group_aggregates(entries, ["bucket"], pivot=pivot)
    members = scratch.store(members.select("pivot", "node", "n_shingles").distinct())
    weighted_members = with_group_aggregates(
        members, ["pivot"], weight=F.sum(_weight())
    )
    n_slices = ceil(col("weight") / config.slice_weight)
    return scratch.store(weighted_members.withColumn("slices", n_slices).drop("weight"))


def _find_unresolved_members(
    sliced_members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return members of multi-slice groups that may still match a node with another ``label``."""
    label = coalesce("root", "node").alias("label")
    labeled_members = sliced_members.join(roots, "node", "left").select(
        "pivot", "node", "n_shingles", label
    )
    candidates = _filter_multi_label_groups(labeled_members, scratch)
    if candidates.isEmpty():
        return candidates
    candidate_texts = candidates.select("node", "label").distinct().join(texts, "node")
    shingles = candidate_texts.mapInArrow(
        lambda batches: _explode_shingles(batches, config), _SHINGLES_SCHEMA
    )
    label_ranges = with_group_aggregates(
        shingles, ["shingle"], low=F.min("label"), high=F.max("label")
    )
    cross_label_counts = (
        label_ranges.filter(col("low") < col("high")).groupBy("node").count()
    )
    can_match = config.reached(col("count"), col("n_shingles") + col("smallest"))
    return _filter_multi_label_groups(
        candidates.join(cross_label_counts, "node").filter(can_match).drop("count"),
        scratch,
    )


def _filter_multi_label_groups(
    members: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Keep members of groups with multiple labels, adding the group's ``smallest`` set size."""
    members = scratch.store(members.drop("smallest"))
    members_with_stats = with_group_aggregates(
        members,
        ["pivot"],
        low=F.min("label"),
        high=F.max("label"),
        smallest=F.min("n_shingles"),
    )
    return scratch.store(
        members_with_stats.filter(col("low") < col("high")).drop("low", "high")
    )


def _build_cross_component_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Tile each group so members outside its largest component are compared with all others."""
    component_weights = members.groupBy("pivot", "label").agg(
        F.sum(_weight()).alias("weight")
    )
    grids = component_weights.groupBy("pivot").agg(
        max_by("label", struct("weight", "label")).alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / config.slice_weight).alias("rows"),
        ceil(F.sum("weight") / config.slice_weight).alias("columns"),
    )
    node_row, all_rows = _slice_arrays(col("rows"))
    node_column, all_columns = _slice_arrays(col("columns"))
    column_tiles = transform(
        all_rows, lambda row: row * col("columns") + node_column[0]
    )
    row_tiles = transform(
        all_columns, lambda column: node_row[0] * col("columns") + column
    )
    tiles = when(col("label") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    members_with_grid = join_lookup(members, grids, ["pivot"])
    return members_with_grid.select(
        "pivot", "node", "label", explode(tiles).alias("tile")
    )


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    # Row order determines the roots. A retried task must choose the same ones, or a shuffle
    # that mixes output from both attempts would lose edges.
    sorted_tiles = (
        tiles.join(texts, "node")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
    )
    return sorted_tiles.mapInArrow(
        lambda batches: _build_tile_forests(batches, config), FOREST_SCHEMA
    )


def _weight() -> Column:
    return col("n_shingles") + _NODE_WEIGHT


def _slice_arrays(n_slices: Column) -> tuple[Column, Column]:
    """Return two array columns: the node's hash-assigned slice index, and all slice indices."""
    return array(pmod(xxhash64("node"), n_slices)), sequence(lit(0), n_slices - 1)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    bands = config.bands
    for block in iter_text_blocks(batches):
        for start in range(0, len(block), _SKETCH_BATCH_SIZE):
            rows = block.slice(start, _SKETCH_BATCH_SIZE)
            shingle_sets = build_shingle_sets(rows["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, bands * config.band_rows), bands
            )
            offsets = np.arange(len(rows) + 1)
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in DOCUMENT_KEY},
                    "n_shingles": shingle_sets.sizes,
                    "digest": binary_array(shingle_sets.digests(), 16 * offsets),
                    "buckets": pa.ListArray.from_arrays(
                        bands * offsets, band_keys.ravel()
                    ),
                }
            )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_blocks(batches):
        shingle_sets = build_shingle_sets(rows["text"], config.shingle_words)
        parent_columns = {
            name: rows[name].take(parent_indices(shingle_sets.sizes))
            for name in ("node", "label")
        }
        yield pa.record_batch(
            {"shingle": shingle_sets.shingles.view(np.int64), **parent_columns}
        )


def _build_tile_forests(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Run union-find within each tile and yield the merged labels with their roots."""
    for rows in iter_group_aligned_blocks(batches, _TILE_KEY):
        shingles, sizes = build_shingle_sets(rows["text"], config.shingle_words)
        labels = rows["label"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        roots = labels.copy()
        for start, length in zip(
            *find_runs(*(rows[key].to_numpy() for key in _TILE_KEY))
        ):
            tile = slice(start, start + length)
            tile_shingles = shingles[offsets[tile.start] : offsets[tile.stop]]
            _union_similar_sets(tile_shingles, sizes[tile], roots[tile], config)
        root_changed = roots != labels
        nodes = np.append(labels[root_changed], roots[root_changed])
        yield pa.record_batch({"node": nodes, "root": np.tile(roots[root_changed], 2)})


def _union_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, roots: np.ndarray, config: SimilarityConfig
) -> None:
    """Update ``roots`` in place so that sets meeting the similarity threshold share a root."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_counts = np.bincount(parent_indices(sizes)[is_shared], minlength=len(sizes))
    shared_sets = np.split(
        shingle_ids[is_shared], lengths_to_offsets(shared_counts)[1:-1]
    )
    in_current_set = np.zeros(len(doc_freqs), bool)
    for i in range(1, len(sizes)):
        size_sums = sizes[:i] + sizes[i]
        can_match = config.reached(
            np.minimum(shared_counts[:i], shared_counts[i]), size_sums
        )
        candidates = np.flatnonzero(can_match & (roots[:i] != roots[i]))
        in_current_set[shared_sets[i]] = True
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if config.reached(
                np.count_nonzero(in_current_set[shared_sets[j]]), size_sums[j]
            ):
                roots[roots == roots[i]] = roots[j]
                candidates = candidates[roots[candidates] != roots[i]]
        in_current_set[shared_sets[i]] = False
