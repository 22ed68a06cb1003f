"""Test skew-safe operators against brute-force results and check that they balance load."""

import random
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.builders import create_df
from undersold.operators.components import connected_components
from undersold.operators.edit_distance import find_near_duplicate_pairs
from undersold.operators.frames import select_namespace
from undersold.operators.joins import Dimension, DuplicateKeyError
from undersold.operators.percentiles import aggregate_with_percentiles
from undersold.operators.running import with_exclusive_prefix_sums
from undersold.operators.temporal import FIRST, LAST, lag_over_editions
from undersold.operators.windows import SLICE, SplitWindow, lag_after_filter
from undersold.session import MAX_BROADCAST_BYTES, SINGLE_TASK_ROWS, materialize


def nulls_first(row):
    return [(value is not None, value) for value in row]


def collect_ordered_groups(rows):
    """Group rows by key, with each group sorted in window order."""
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0])
    ]


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 30)),
        min_size=40,
        max_size=120,
    )
)
def test_split_window_matches_unsplit_window(spark, tiny_slices, rows):
    weighted = [(key, value, (value or 0) % 3) for key, value in rows]
    window = SplitWindow(
        create_df(spark, weighted, "k string, v int, w int"), ["k"], ["v"], "w"
    )
    result = window.with_columns(
        {
            "lag": window.lag("v"),
            "lead": window.lead("v"),
            "upto": window.running_count(),
            "total": window.group_count(),
        }
    )
    expected = []
    for group in collect_ordered_groups(weighted):
        values = [None, *(value for _, value, _ in group), None]
        running = list(accumulate(weight for *_, weight in group))
        expected += [
            (*row, values[i], values[i + 2], running[i], running[-1])
            for i, row in enumerate(group)
        ]
    actual = result.drop(SLICE).collect()
    assert sorted(actual, key=nulls_first) == sorted(expected, key=nulls_first)


@pytest.mark.parametrize("copies", [0, 60])
def test_one_sided_window_returns_lag_or_lead_per_row(spark, tiny_slices, copies):
    rows = [(key, n) for key in ("hot", None) for n in range(150)] + [
        ("hot", 77)
    ] * copies
    uses_lead = col("v") % 2 == 0
    df = create_df(spark, rows, "k string, v int")
    window = SplitWindow(df, ["k"], ["v"], looks_ahead=uses_lead)
    neighbour = when(uses_lead, window.lead("v")).otherwise(window.lag("v"))
    result = window.with_columns({"neighbour": neighbour}).collect()

    expected = []
    for group in collect_ordered_groups(rows):
        values = [None, *(value for _, value in group), None]
        expected += [
            (k, v, values[i if v % 2 else i + 2]) for i, (k, v) in enumerate(group)
        ]
    actual = [(row.k, row.v, row.neighbour) for row in result]
    assert sorted(actual, key=nulls_first) == sorted(expected, key=nulls_first)
    assert len({row[SLICE] for row in result}) > 8
    with pytest.raises(ValueError, match="can't count"):
        window.group_count()


@pytest.mark.parametrize(
    "order", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_hot_key_is_distributed_across_slices(spark, tiny_slices, order):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS k", f"{order} AS v")
    window = SplitWindow(df, ["k"], ["v"])
    slices = (
        window.with_columns({"number": window.running_count()})
        .filter("k = -1")
        .groupBy(SLICE)
        .agg(count("*").alias("rows"), F.sum("number").alias("numbers"))
        .collect()
    )
    assert max(row.rows for row in slices) < 60_000 / 8
    assert sum(row.numbers for row in slices) == 20_000 * 20_001 // 2


@pytest.mark.parametrize("keeps_slices", [True, False])
def test_lag_after_filter_skips_empty_slices(spark, tiny_slices, keeps_slices):
    rows = [("hot", n) for n in range(200)] + [("cold", n) for n in (1, 4, 150)]
    retained_values = {0, 1, 2, 3, 4, 90, 150, 151, 198}
    sliced = SplitWindow(
        create_df(spark, rows, "k string, v int"), ["k"], ["v"]
    ).with_columns({})
    filtered = sliced.filter(col("v").isin(retained_values))
    if not keeps_slices:
        filtered = filtered.drop(SLICE)
    actual = lag_after_filter(
        filtered, ["k"], ["v"], {"previous": "v"}, keep=col("v") % 2 == 0
    )
    assert sorted(actual.collect()) == [
        ("cold", 4, 1),
        ("cold", 150, 4),
        ("hot", 0, None),
        ("hot", 2, 1),
        ("hot", 4, 3),
        ("hot", 90, 4),
        ("hot", 150, 90),
        ("hot", 198, 151),
    ]


def test_percentiles_match_numpy(spark, tiny_slices):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(301)],
        "tied": [rng.choice([1.0, 2.0, 2.0, 2.0, 7.0]) for _ in range(200)],
        "single": [3.0],
        None: [1.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    probs = {"least": 0, "p05": 0.05, "median": 0.5, "p99": 0.99, "greatest": 1}
    values = create_df(spark, [*rows, ("nulls", None)], "k string, v double")
    result = aggregate_with_percentiles(values, ["k"], "v", probs, [count("v")])
    actual = {key: stats for key, *stats in result.collect()}
    assert actual.pop("nulls") == [0] + [None] * len(probs)
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            [len(values), *np.quantile(values, [*probs.values()])]
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, tiny_slices, configure, how):
    configure(MAX_BROADCAST_BYTES, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS k"
    fact_df = spark.range(600, numPartitions=6).selectExpr(key_expr, "id")
    dim_df = spark.range(0, 300, 2).selectExpr("id AS k", "-id AS v")
    joined = Dimension.measured(dim_df, ["k"]).join(fact_df, how)
    expected = fact_df.join(dim_df, "k", how).collect()
    assert sorted(joined.collect(), key=nulls_first) == sorted(
        expected, key=nulls_first
    )


def test_dimension_validation_reports_duplicate_keys_and_ignores_nulls(spark):
    Dimension.validated(
        create_df(spark, [(None,), (None,), ("a",)], "k string"), ["k"], "list"
    )
    with pytest.raises(DuplicateKeyError, match="The list repeats 1 key.*'b'"):
        Dimension.validated(
            create_df(spark, [("a",), ("b",), ("b",)], "k string"), ["k"], "list"
        )


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(199, n) for n in range(100, 140)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges = create_df(
        spark, [*chain, *star, *cycle, (300, 300), (None, 301)], "a int, b int"
    )
    actual = {
        row.node: (row.smallest, row.size)
        for row in connected_components(edges).collect()
    }
    assert actual == (
        dict.fromkeys(range(61), (0, 61))
        | dict.fromkeys([*range(100, 140), 199], (100, 41))
        | dict.fromkeys(range(200, 203), (200, 3))
    )


@pytest.mark.parametrize("bucket_size", [2, 32])
def test_near_duplicate_pairs_match_brute_force(spark, bucket_size):
    rng = random.Random(2)
    words = ["".join(rng.choices("aé😀", k=rng.randrange(9))) for _ in range(300)]
    texts = {(rng.choice("xy"), word) for word in words}
    expected = {
        (a, b, levenshtein(a, b))
        for (block_a, a), (block_b, b) in combinations(sorted(texts), 2)
        if block_a == block_b and levenshtein(a, b) <= 2
    }
    df = create_df(spark, [*texts, *texts, ("x", None)], "block string, word string")
    actual = find_near_duplicate_pairs(
        df, ["block"], "word", bucket_size=bucket_size
    ).collect()
    assert sorted(actual) == sorted(expected)


def test_near_duplicate_pairs_are_complete_with_common_prefix_and_suffix(spark):
    texts = [f"flat 😀, mill lane {n}, teston, north, ls1 1aa" for n in range(90, 160)]
    distances = [(a, b, levenshtein(a, b)) for a, b in combinations(sorted(texts), 2)]
    df = create_df(spark, [(1, text) for text in texts], "block int, word string")
    actual = find_near_duplicate_pairs(df, ["block"], "word").collect()
    assert sorted(actual) == [pair for pair in distances if pair[2] <= 2]


def test_near_duplicate_pairs_are_complete_with_oversized_buckets(spark, configure):
    rng = random.Random(7)
    hot_block = {("x", f"mill {chr(0x4E00 + n)} lane") for n in range(270)}
    texts = hot_block | {
        ("y", "".join(rng.choices("ab", k=rng.randrange(10)))) for _ in range(400)
    }
    pairs = [(a, b) for (x, a), (y, b) in combinations(sorted(texts), 2) if x == y]
    expected = sorted(
        (a, b, distance) for a, b in pairs if (distance := levenshtein(a, b)) <= 2
    )
    df = create_df(spark, texts, "block string, word string")
    for task_rows in (100, 1_000):
        configure(SINGLE_TASK_ROWS, task_rows)
        assert (
            sorted(find_near_duplicate_pairs(df, ["block"], "word").collect())
            == expected
        )


def test_select_namespace_handles_special_characters_and_name_collisions(spark):
    df = spark.range(1).select(*(lit(n) for n in range(4)))
    df = df.toDF("id", "ns:a.b`", "ns:ID", "other")
    selected = select_namespace(df, "ns:", keep=["id"])
    assert selected.first().asDict() == {"id": 0, "a.b`": 1, "ID_2": 2}


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS k")
    rows = with_exclusive_prefix_sums(
        skewed, ["k", "id"], materialize, place=lit(1), sum=col("id")
    )
    rows = rows.orderBy("k", "id").collect()
    assert [row.place for row in rows] == list(range(3000))
    assert [row.sum + row.id for row in rows] == list(
        accumulate(row.id for row in rows)
    )


def test_lag_over_editions_matches_per_edition_lag(spark, tiny_slices):
    rng = random.Random(5)
    rows = [
        (min(rng.randrange(12), 6), position, *sorted(rng.choices(range(6), k=2)))
        for position in range(300)
    ]
    versions = create_df(spark, rows, f"k int, place int, {FIRST} int, {LAST} int")
    lagged = lag_over_editions(versions, ["k"], ["place"], wanted=col("place") % 3 > 0)
    actual = [
        (edition, row.place, row.previous.place)
        for row in lagged.collect()
        for edition in range(row[FIRST], row[LAST] + 1)
    ]
    expected = [
        (edition, row[1], prev_row[1])
        for edition in range(6)
        for group in collect_ordered_groups(
            row for row in rows if row[2] <= edition <= row[3]
        )
        for prev_row, row in zip(group, group[1:])
        if row[1] % 3
    ]
    assert sorted(actual) == sorted(expected)
