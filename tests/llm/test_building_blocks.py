"""Tests for executor-side helpers and hot-key skew handling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from undersold.llm.arrays import (
    merge_spans,
    encode_varints,
    sliding_reduce,
    decode_varints,
)
from undersold.llm.batches import iter_text_blocks, iter_group_aligned_blocks
from undersold.llm.hot_keys import find_hot_keys, join_lookup, with_group_aggregates
from undersold.llm.scratch import ScratchDirectory, keep
from undersold.llm.union_find import find_roots
from undersold.llm.words import ALPHANUMERIC, TokenizedTexts

no_deadline = settings(deadline=None)
texts = st.lists(st.none() | st.text("aAb1é🙂 \t\n\x00\x1c,_", max_size=40), max_size=6)


@no_deadline
@given(texts)
def test_tokenization_matches_reference_regexes(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    for tokenized, tokenize in [
        (TokenizedTexts(column), brute_force.words),
        (TokenizedTexts(column, ALPHANUMERIC, lower=True), brute_force.terms),
    ]:
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert tokenized.spellings().to_pylist() == expected
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
        word_hashes = set(zip(expected, tokenized.hashes().tolist()))
        assert (
            len(word_hashes)
            == len(set(expected))
            == len({value for _, value in word_hashes})
        )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    variants += ["a" * 39, "a" * 39 + "\x00", "12345678abcdefgh", "abcdefgh12345678"]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


@no_deadline
@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=5),
        max_size=5,
    )
)
def test_varint_round_trip(int_lists):
    values = np.array(
        [value for int_list in int_lists for value in int_list], np.uint64
    )
    encoded = encode_varints(values, np.array(list(map(len, int_lists)), np.int64))
    assert decode_varints(encoded).tolist() == values.tolist()
    assert [
        decode_varints(encoded[row : row + 1]).tolist() for row in range(len(int_lists))
    ] == int_lists


@no_deadline
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = list(map(min, brute_force.windows(values, width)))
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == expected


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merge_spans_coalesces_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    starts, ends = merge_spans(starts, starts + lengths)
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [pos for span in zip(starts, ends) for pos in range(*span)] == sorted(
        covered
    )
    assert (starts[1:] > ends[:-1]).all()


def test_blocks_respect_size_limit_and_group_boundaries():
    batch = pa.record_batch(
        {"group": [1, 1, 2, 2, 2, 3], "text": ["x" * 400_000] * 5 + [None]}
    )
    assert list(map(len, iter_text_blocks([batch[:1], batch[1:1], batch[1:]]))) == [
        2,
        2,
        2,
    ]
    groups = [
        block["group"].to_pylist()
        for block in iter_group_aligned_blocks([batch[:3], batch[3:]], ["group"])
    ]
    assert groups == [[1, 1], [2, 2, 2], [3]]


def test_union_find_merges_only_connected_nodes():
    chain = np.array(random.Random(0).sample(range(1, 500), 499))
    assert find_roots(501, chain[:-1], chain[1:]).tolist() == [0, *[1] * 499, 500]


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS k")


def test_hot_key_handling_matches_plain_aggregation_and_join(spark, skewed):
    assert find_hot_keys(skewed, ["k"]).collect() == [(-1,)]
    aggregates_df = skewed.groupBy("k").agg(F.max("id").alias("last"))
    enriched_df = with_group_aggregates(skewed, ["k"], last=F.max("id"))
    assert sorted(enriched_df.select("k", "id", "last").collect()) == sorted(
        skewed.join(aggregates_df, "k").collect()
    )
    for lookup_df in (
        aggregates_df.filter("k % 2 = 0"),
        aggregates_df.filter("k < 100"),
    ):
        joined_df = join_lookup(skewed, lookup_df, ["k"], "left")
        assert sorted(joined_df.collect()) == sorted(
            skewed.join(lookup_df, "k", "left").collect()
        )


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("undersold.session.shared_folder", lambda _: str(tmp_path))
    (tmp_path / "foreign").mkdir()
    with ScratchDirectory(spark, "passing") as scratch:
        materialized_df = keep(scratch.store(spark.range(3)), "lasting")
    assert sorted(path.name[:7] for path in tmp_path.iterdir()) == [
        "foreign",
        "lasting",
    ]
    assert materialized_df.count() == 3
