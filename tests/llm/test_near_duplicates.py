"""Tests that SuperMinHash signatures estimate Jaccard similarity and groups match an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_doc_rows,
    random_words,
    read_table_rows,
    with_edge_case_rows,
)
from undersold.llm import near_duplicates, queries
from undersold.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from undersold.llm.scratch import ScratchDirectory
from undersold.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from undersold.llm.union_find import FOREST_SCHEMA, merge_forests

BASE = random_words("base", 101, 10**9)
CHAIN = random_words("chain", 400)
TEMPLATE = random_words("template", 200)
SYNTHETIC_ROWS = with_edge_case_rows(
    make_doc_rows(
        [
            BASE[:81],
            BASE,
            BASE[21:],
            "\n".join(BASE).replace("w", "W"),
            "ONE",
            "la la",
            random_words("long", 30_000),
            random_words("long", 30_000)[2000:],
            *(CHAIN[start : start + 100] for start in range(290, 0, -10)),
        ]
    )
)
# All documents share one template; their suffixes split them into near-duplicate groups of three.
SHARED_TEMPLATE_ROWS = make_doc_rows(
    TEMPLATE
    + random_words(("ending", n // 3), 20 + n // 3)
    + random_words(n, n % 3 * 4)
    for n in range(90)
)
CASES = {
    "planted": (SYNTHETIC_ROWS, SimilarityConfig(shingle_words=2)),
    "planted in slices": (SYNTHETIC_ROWS, SimilarityConfig(slice_weight=1500)),
    "crowd": (SHARED_TEMPLATE_ROWS, SimilarityConfig(shingle_words=2)),
    "crowd in slices": (
        SHARED_TEMPLATE_ROWS,
        SimilarityConfig(shingle_words=2, band_rows=1, slice_weight=4000),
    ),
    "empty": ([], SimilarityConfig()),
}


@pytest.fixture(scope="module")
def results(ahead, tables):
    def collect_groups(spark, rows, config):
        return near_duplicate_groups(corpus(spark, rows), config).collect()

    def merge_chain(spark):
        edges = [
            (node, root)
            for root in range(40)
            for node in (root, root + 1)
            if root != 20
        ]
        with ScratchDirectory(spark, "test") as scratch:
            return merge_forests(
                create_df(spark, edges, FOREST_SCHEMA), scratch, links_per_task=20
            ).collect()

    return {name: ahead(collect_groups, *case) for name, case in CASES.items()} | {
        "query": ahead(lambda spark: queries.near_duplicates(spark, tables).collect()),
        "drop": ahead(
            lambda spark: drop_near_duplicates(corpus(spark, SYNTHETIC_ROWS)).collect()
        ),
        "chain": ahead(merge_chain),
    }


@pytest.mark.parametrize("name", CASES)
def test_groups_match_brute_force(results, name):
    rows, config = CASES[name]
    actual = [
        (row.doc_id, row.n_shingles, row.component_id) for row in results[name].result()
    ]
    expected = brute_force.near_duplicate_groups(rows, config.shingle_words)
    assert sort_rows(actual) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(results):
    groups = results["planted in slices"].result()
    representatives = {
        (row.doc_id, row.text_key) for row in groups if row.representative
    }
    deduplicated = results["drop"].result()
    assert sort_rows([row.doc_id] for row in deduplicated) == sort_rows(
        [doc_id] for doc_id, _ in representatives
    )
    assert {row.doc_id for row in deduplicated} == {row.component_id for row in groups}
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(SYNTHETIC_ROWS)
    assert {row["a.b"] for row in deduplicated} == {"extra"}


def test_query_keeps_first_document_per_group(results, tables):
    groups = brute_force.near_duplicate_groups(
        read_table_rows(tables, "documents", "doc_id", "text"), 2
    )
    expected = [
        (doc_id, n_shingles, first_id, doc_id == first_id)
        for doc_id, n_shingles, first_id in groups
    ]
    assert sort_rows(results["query"].result()) == sort_rows(expected)


def test_merges_forests_across_multiple_levels(results):
    roots = [root for _, root in sorted(results["chain"].result())]
    assert roots == [roots[0]] * 21 + [roots[-1]] * 20 and roots[0] != roots[-1]


def test_tile_roots_are_independent_of_row_order(spark):
    def build_forest(nodes):
        members = [(0, 0, node, node) for node in nodes]
        tiles_df = create_df(
            spark, members, "pivot long, tile long, node long, label long"
        )
        texts_df = create_df(
            spark, [(node, " ".join(BASE)) for node in nodes], "node long, text string"
        )
        return sort_rows(
            near_duplicates._compare_tiles(
                tiles_df, texts_df, SimilarityConfig()
            ).collect()
        )

    assert build_forest(range(6)) == build_forest(range(6)[::-1]) != []


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = [random_words(n, 100, 10**9) for n in range(400)]
    texts = [" ".join(part) for words in unions for part in (words[:75], words[25:])]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), 128)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.006)
    assert estimates.var() < 0.7 * 0.25 / 128


@pytest.mark.parametrize("size", [5, 50, 500])
def test_pairs_at_threshold_have_expected_band_collision_rate(size):
    config = SimilarityConfig()
    unions = [random_words(n, size, 10**9) for n in range(300)]
    texts = [" ".join(part) for words in unions for part in (words, words[size // 5 :])]
    signatures = compute_signatures(
        build_shingle_sets(pa.array(texts), 1), config.bands * config.band_rows
    )
    band_keys = compute_band_keys(signatures, config.bands)
    collisions = band_keys[0::2] == band_keys[1::2]
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**config.band_rows, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = ["one", None, " ".join(random_words(0, 2000)), "two words"]
    batched = compute_signatures(build_shingle_sets(pa.array(texts), 1), 64)
    unbatched = [
        compute_signatures(build_shingle_sets(pa.array([text], pa.string()), 1), 64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_early_termination_preserves_minimum_hash_values():
    words = random_words(0, 50, 10**9)
    signatures = compute_signatures(
        build_shingle_sets(pa.array([" ".join(words), *words]), 1), 64
    )
    assert np.array_equal(signatures[0], signatures[1:].min(axis=0))
