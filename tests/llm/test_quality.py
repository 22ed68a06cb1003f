"""Tests for text statistics, decision list learning and quality classification of held-out documents."""

import re

import numpy as np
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
from undersold.llm import queries
from undersold.llm.decision_list import Condition, DecisionList
from undersold.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from undersold.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"
UNIQUE_WORDS = random_words(0, 30_000, 10**9)
ROWS = with_edge_case_rows(
    make_doc_rows(
        [
            UNIQUE_WORDS[:50],
            UNIQUE_WORDS[:49],
            UNIQUE_WORDS[:75] + UNIQUE_WORDS[:25],
            UNIQUE_WORDS[:74] + UNIQUE_WORDS[:26],
            "a a a a",
            "a b c a B c",
            "line\n \nline\n \nline\r\nline \n<#*$%&|>",
            [f"{word}#" for word in UNIQUE_WORDS[:60]],
            UNIQUE_WORDS + UNIQUE_WORDS[:3],
            random_words(1, 400, vocabulary=9),
        ]
    )
)
NO_SYMBOLS = DecisionList(((Condition("symbols_per_word", True, 0.5),),))


def fails_base_rules(text):
    n_words, *_, n_repeat_words = brute_force.expected_text_counts(text)
    return n_words < 50 or 2 * n_repeat_words > n_words


def test_counts_and_base_rules_match_brute_force(spark):
    evaluated = evaluate_quality(corpus(spark, ROWS), NO_SYMBOLS).collect()
    actual = [
        (row.document.doc_id, *row.counts[:5], row.base_failed) for row in evaluated
    ]
    expected = [
        (doc_id, *brute_force.expected_text_counts(text), fails_base_rules(text))
        for doc_id, text in ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert [(row.document.doc_id, row.rule) for row in evaluated if row.rule] == [
        (7, "symbols_per_word > 0.5")
    ]


def test_drop_low_quality_preserves_columns_without_python_udf_or_shuffle(
    spark, capsys
):
    docs_df = corpus(spark, ROWS)
    filtered_df = drop_low_quality(docs_df, NO_SYMBOLS)
    expected = [
        row
        for row in docs_df.collect()
        if not fails_base_rules(row.text) and row.doc_id != 7
    ]
    assert sort_rows(filtered_df.collect()) == sort_rows(expected)
    filtered_df.explain()
    assert not re.search("Python|Pandas|InArrow|Exchange", capsys.readouterr().out)


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_examples(size):
        features = {name: rng.random(size) for name in "xyz"}
        return features, (features["x"] > 0.8) | (features["y"] <= 0.3) & (
            features["z"] > 0.5
        )

    train_features, train_labels = generate_examples(3000)
    rules = DecisionList.learn(
        train_features, train_labels ^ (rng.random(3000) < 0.03)
    ).rules
    test_features, test_labels = generate_examples(3000)
    rejected = np.any(
        [np.all([c.holds(test_features) for c in rule], axis=0) for rule in rules],
        axis=0,
    )
    assert (rejected == test_labels).mean() > 0.98
    assert len(rules) <= 6


@pytest.mark.parametrize("bad", [[], [True] * 4, [False] * 4, [True, False] * 2])
def test_learns_no_rules_from_single_class_or_constant_feature(bad):
    assert DecisionList.learn({"x": np.ones(len(bad))}, np.array(bad, bool)).rules == ()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_training_ignores_null_labels(spark, rows):
    docs_df = corpus(spark, rows)
    labels = [(0, 1), (0, 1), (7, None), (None, 0), (404, 0)]
    rules = learn_quality_rules(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert rules == DecisionList()
    assert drop_low_quality(docs_df, rules).count() == sum(
        not fails_base_rules(text) for _, text in rows
    )


def test_learned_rules_are_accurate_on_held_out_labels(spark, tables):
    docs_df, labels_df = (
        read_table(spark, tables, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=150
    )
    evaluated_df = (
        evaluate_quality(docs_df, rules)
        .where("NOT base_failed")
        .select("document.doc_id", "kept")
    )
    held_out = evaluated_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").collect()
    assert any(row.quality == 0 for row in held_out)
    assert np.mean([row.kept == row.quality for row in held_out]) > 0.98


def test_query_evaluates_every_document(spark, tables):
    actual = queries.quality_rules(spark, tables).collect()
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.expected_text_counts(text), fails_base_rules(text))
        for doc_id, text in rows
    ]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in actual)
