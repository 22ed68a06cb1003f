"""Quality filtering: two fixed rules, then a decision list learned from labelled documents.

Statistics and rules are row-level built-in Spark expressions, so evaluating a corpus needs
neither a shuffle nor Python on the executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from undersold.llm.decision_list import DecisionList
from undersold.operators.frames import named, with_costly_column

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Spark's regular expressions treat only ASCII characters as whitespace.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Features available to the rules, each a (numerator, denominator) pair of counts.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of whole-text counts, all 0 for null. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    text = coalesce(text, lit(""))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_sentence_ends": regexp_count(text, lit("[.!?]+")),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def text_statistics(counts: Column) -> Column:
    """Return a struct of ratio features from ``text_counts``. A zero denominator gives 0."""
    ratios = {
        name: try_divide(counts[a], counts[b]) for name, (a, b) in _RATIOS.items()
    }
    return struct(
        *(coalesce(ratio, lit(0.0)).alias(name) for name, ratio in ratios.items())
    )


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive."""
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DecisionList:
    """Learn rules from documents that pass the base rules; empty unless both classes are present.

    Args:
        labels: Rows of ``doc_id`` and ``quality``, where 0 means bad. Null labels and null ids
            are ignored, and a document with conflicting labels counts as bad.
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their id.
            Bounds both the label broadcast and the statistics collected to the driver.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    docs_with_counts = with_costly_column(
        labelled_docs, "counts", text_counts(col("text"))
    )
    examples = (
        docs_with_counts.filter(~fails_base_rules(col("counts")))
        .select("doc_id", "bad", text_statistics(col("counts")).alias("statistics"))
        .distinct()
        .orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .collect()
    )
    features = {
        name: np.array([row.statistics[name] for row in examples]) for name in _RATIOS
    }
    return DecisionList.learn(features, np.array([row.bad for row in examples], bool))


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate each row's full text independently, including duplicates and rows with nulls.

    Null and empty texts fail the base rules. Empty input returns no rows.

    Returns:
        The input row as a ``document`` struct, to avoid column name collisions; its ``counts``;
        ``base_failed``; ``rule``, describing the first learned rule that rejects it; and ``kept``.
    """
    rows = docs.select(struct(*map(named, docs.columns)).alias("document"))
    rows = with_costly_column(rows, "counts", text_counts(col("document.text")))
    base_failed = fails_base_rules(col("counts"))
    rule = when(~base_failed, rules.first_match(text_statistics(col("counts"))))
    passes_rules = ~base_failed & rule.isNull()
    return rows.withColumns(
        {"base_failed": base_failed, "rule": rule, "kept": passes_rules}
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return evaluate_quality(docs, rules).filter("kept").select("document.*")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it would run once per element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort cheap hashes for candidates, then verify by text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def get_text_and_start(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - 3), pack_hash_and_start)
    candidates = array_distinct(
        _filter_duplicate_prefixes(keys, lambda key: shiftright(key, 32))
    )
    repeats = _filter_duplicate_prefixes(
        transform(candidates, get_text_and_start), lambda trigram: trigram["text"]
    )
    covered_positions = transform(
        repeats, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return items that share a prefix with a neighbour in sorted order. Some may appear twice."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_previous(index: Column) -> Column:
            return get_prefix(sorted_items[index]) == get_prefix(
                sorted_items[index - 1]
            )

        indices = F.filter(sequence(lit(1), size(sorted_items) - 1), matches_previous)
        pairs = transform(
            indices, lambda index: array(sorted_items[index - 1], sorted_items[index])
        )
        return when(size(sorted_items) > 1, flatten(pairs)).otherwise(array())

    return _evaluate_once(sort_array(items), find_adjacent_duplicates)
