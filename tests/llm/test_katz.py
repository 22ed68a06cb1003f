"""Tests comparing the stored Katz backoff model with an in-memory reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from math import log10
from zlib import crc32

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    make_doc_rows,
    read_table_rows,
    with_edge_case_rows,
)
from undersold.llm import queries
from undersold.llm.katz import KatzModel
from undersold.llm.ngram_batches import TaskLimits

BEGIN, END = "<begin> ", "<end> "
TINY_LIMITS = TaskLimits(batch_bytes=2000, shard_ngrams=1000, short_codes=40)


def zipf_text(seed):
    rng = np.random.default_rng(seed)
    return [f"w{word_id}" for word_id in rng.zipf(1.4, 20 + seed % 50)]


TRAINING_ROWS = with_edge_case_rows(make_doc_rows(map(zipf_text, range(120))))
SCORING_ROWS = [
    *TRAINING_ROWS,
    *((n, " ".join(zipf_text(n)).upper()) for n in range(200, 240)),
]
CASES = {
    "unigrams": (TRAINING_ROWS, SCORING_ROWS, 1, TINY_LIMITS),
    "bigrams": (TRAINING_ROWS, SCORING_ROWS, 2, TaskLimits()),
    "four-grams in many portions": (TRAINING_ROWS, SCORING_ROWS, 4, TINY_LIMITS),
    "nothing to discount": (
        make_doc_rows(["a b c"] * 9),
        make_doc_rows(["a b c", "c a z"]),
        3,
        TINY_LIMITS,
    ),
    "no training": ([], SCORING_ROWS, 2, TINY_LIMITS),
    "nothing to score": (TRAINING_ROWS, [], 1, TINY_LIMITS),
}


def tokens(text):
    return [BEGIN, *brute_force.words(brute_force.ascii_lower(text)), END]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][word] += 1
        self.frequencies = Counter(
            (len(history), count)
            for history, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        sequence = tuple(tokens(text))
        return [
            (sequence[max(pos + 1 - self.order, 0) : pos], sequence[pos])
            for pos in range(1, len(sequence))
        ]

    def discount(self, history_length, count):
        n = [self.frequencies[history_length, r] for r in range(7)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1
        correction = 6 * n[6] / n[1]
        factor = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return factor if 0 < factor <= 1 else 1

    def seen(self, history):
        word_counts = self.followers[history]
        discounted = {
            word: count * self.discount(len(history), count)
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted == word_counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, history):
        lower_order_mass = sum(
            self.probability(history[1:], word) for word in self.seen(history)
        )
        return (1 - sum(self.seen(history).values())) / (
            1 - lower_order_mass if history else 1
        )

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, rows):
        unigram_counts = self.followers[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        for doc_id, text in rows:
            events = self.events(text)
            base_score = sum(
                log10((unigram_counts[word] + 1) / smoothed_total) for _, word in events
            )
            score = sum(log10(self.probability(*event)) for event in events)
            yield doc_id, len(events), sum(
                word in unigram_counts for _, word in events
            ), base_score, score


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(map(tuple, x), key=lambda r: repr(r[:3])) for x in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@pytest.fixture(scope="module")
def results(ahead, tables):
    def fit_and_score(spark, training_rows, scoring_rows, order, limits):
        model = KatzModel.fit(corpus(spark, training_rows), order, portions=limits)
        return model.score(corpus(spark, scoring_rows), limits).collect()

    query_future = ahead(
        lambda spark: queries.language_model_scores(spark, tables).collect()
    )
    return {name: ahead(fit_and_score, *case) for name, case in CASES.items()} | {
        "query": query_future
    }


@pytest.mark.parametrize("name", CASES)
def test_scores_match_reference_model(results, name):
    training_rows, scoring_rows, order, _ = CASES[name]
    reference = ReferenceKatzModel([text for _, text in training_rows], order)
    assert_same_scores(results[name].result(), reference.scores(scoring_rows))


@pytest.mark.parametrize(
    "history", [(), (BEGIN,), ("w1", "w1"), ("la", "la"), ("new", "w2")]
)
def test_reference_probabilities_sum_to_one(history):
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    total = sum(
        reference.probability(history, word)
        for word in [*reference.followers[()], "unknown"]
    )
    assert total == pytest.approx(1, abs=1e-12)


def test_query_fits_on_training_split_and_beats_unigram_baseline(results, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    actual = results["query"].result()
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids],
        queries.MODEL_ORDER,
    )
    scores = [(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in actual]
    assert_same_scores(scores, reference.scores(rows))
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference.followers[()].total()}
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
