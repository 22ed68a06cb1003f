"""Tests for URL rules, the two character n-gram models and classifying unmatched URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import corpus, read_table_rows
from undersold.llm import queries
from undersold.llm.url_filter import (
    UrlModel,
    UrlRule,
    classify_urls,
    next_char_probability,
    with_rule_verdicts,
)

PAGES_SCHEMA = "page_id long, url string"
RULES = [UrlRule("good.example", "/", True), UrlRule("bad.example", "/", False)]

# Expected (host, path, rule, verdict) for each URL when there is too little training data.
EXPECTED_BY_URL = {
    "https://Shop.COM/En/1?q=/x": ("shop.com", "/En/1", "com/", "allow"),
    "http://example.com/en/1#a": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://É.net/fr/a://b.com/": ("É.net", "/fr/a://b.com/", "net/fr/", "block"),
    "http://a.com/"
    + "long\n" * 20_000: ("a.com", "/" + "long\n" * 20_000, "com/", "allow"),
    "example.com/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}
UNMATCHED_URLS = {
    "http://a.com?/": "a.com",
    "http://a.com:80/": "a.com:80",
    "http://a.net/es": "a.net",
}


def generate_urls(seed, good_host, bad_host, count=300):
    rng = random.Random(seed)
    topics = [
        ["casino", "xxx", "win-big", "pills"],
        ["science", "history", "recipe", "garden"],
    ]
    hosts = [bad_host, good_host]
    return [
        (n, f"https://{hosts[n % 2]}/{'/'.join(rng.choices(topics[n % 2], k=3))}/{n}")
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def ruled(spark):
    pages_df = corpus(
        spark, generate_urls(0, "good.example", "bad.example"), PAGES_SCHEMA
    )
    return with_rule_verdicts(pages_df, RULES)


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(None, url) for url in [*EXPECTED_BY_URL, *UNMATCHED_URLS] * 2]
    pages_df = corpus(spark, rows, PAGES_SCHEMA).withColumnRenamed("size", "host")
    classified = classify_urls(pages_df, queries.URL_RULES).collect()
    assert len(classified) == len(rows)
    for row in classified:
        if row.url in EXPECTED_BY_URL:
            assert (row.host, row.path, row.rule, row.verdict) == EXPECTED_BY_URL[
                row.url
            ]
        else:
            assert (row.host, row.rule) == (UNMATCHED_URLS[row.url], None)
            assert row.verdict == ("allow" if row.allow_probability >= 0.5 else "block")


def test_model_generalizes_to_unmatched_urls(spark, ruled):
    pages_df = corpus(spark, generate_urls(1, "new.test", "new.test"), PAGES_SCHEMA)
    classified = classify_urls(pages_df, RULES, UrlModel.fit(ruled)).collect()
    assert (
        np.mean([(row.verdict == "allow") == row.page_id % 2 for row in classified])
        > 0.98
    )
    assert (
        np.mean([abs(row.allow_probability - row.page_id % 2) for row in classified])
        < 0.15
    )


def test_pruned_model_respects_max_grams_and_stays_normalized(ruled):
    model = UrlModel.fit(ruled, max_grams=300).allowed
    assert 20 < sum(len(probabilities) for _, probabilities in model.values()) <= 300
    assert len({len(context) for context in model}) > 1
    for context in ("????", "scie", "e/hi", "zzzz"):
        total = sum(
            next_char_probability(model, context + chr(code)) for code in range(256)
        )
        assert total == pytest.approx(1)


def test_model_is_neutral_without_examples_of_both_classes(spark):
    pages_df = corpus(
        spark, generate_urls(0, "good.example", "new.test", 20), PAGES_SCHEMA
    )
    assert {row[-2:] for row in classify_urls(pages_df, RULES).collect()} == {
        (0.5, "allow")
    }
    assert classify_urls(corpus(spark, [], PAGES_SCHEMA), RULES).collect() == []


def test_query_classifies_every_page(spark, tables):
    classified = queries.url_verdicts(spark, tables).collect()
    assert sorted(row[:1] for row in classified) == sorted(
        read_table_rows(tables, "pages", "page_id")
    )
    verdict_by_rule = {
        str(rule): "allow" if rule.allow else "block" for rule in queries.URL_RULES
    }
    assert all(
        row.verdict == verdict_by_rule[row.rule] for row in classified if row.rule
    )
    assert {row.verdict for row in classified if not row.rule} == {"allow", "block"}
