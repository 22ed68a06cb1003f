"""Test that pre-shuffle key filters have no false negatives, even when saturated."""

from collections import Counter

import pytest

from undersold.operators.joins import Dimension
from undersold.operators.screens import KeyScreen
from undersold.session import MAX_BROADCAST_BYTES


def test_prefilter_keeps_duplicate_keys_with_few_false_positives(spark, configure):
    configure(MAX_BROADCAST_BYTES, 1_024)
    df = spark.range(5_100).selectExpr("nullif(id % 5000, 0) AS k")
    key_filter = KeyScreen.of_repeats(df, ["k"])
    match_counts = Counter(row.k for row in key_filter.passing(df).collect())
    assert all(match_counts[key] == 2 for key in [None, *range(1, 100)])
    assert match_counts.total() == 5_100 - key_filter.failing(df).count() < 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1_024])
def test_prefiltered_join_matches_plain_join(spark, configure, how, limit):
    configure(MAX_BROADCAST_BYTES, limit)
    fact_df = spark.range(900).selectExpr("id", "nullif(id % 600, 7) AS k")
    dim_df = spark.range(0, 700, 7).selectExpr("nullif(id, 14) AS k", "-id AS value")
    actual = Dimension.measured(dim_df, ["k"]).screened().join(fact_df, how)
    assert Counter(actual.collect()) == Counter(
        fact_df.join(dim_df, "k", how).collect()
    )
