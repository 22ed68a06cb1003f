"""Tests that suffix array and RLZ deduplication remove exactly the word windows seen in earlier documents."""

from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    corpus,
    sort_rows,
    make_doc_rows,
    random_words,
    get_sql_rows,
    read_table_rows,
    with_edge_case_rows,
)
from undersold.llm import queries
from undersold.llm.passages import remove_spans
from undersold.llm.rlz_dedup import RelativeParse, copied_spans
from undersold.llm.suffix_dedup import repeated_spans

SOURCE = random_words("source", 400)
COMMON = random_words("common", 70)
LONG = random_words("long", 30_000)
SYNTHETIC_ROWS = with_edge_case_rows(
    make_doc_rows(
        [
            SOURCE,
            random_words(1, 20) + SOURCE[10:59] + random_words(2, 20),
            random_words(3, 20) + SOURCE[100:150] + random_words(4, 20),
            "start\n" + "\t \n".join(SOURCE[200:251]) + "\n\nend  of text",
            SOURCE[:150] + ["changed"] + SOURCE[151:],
            " ".join(SOURCE).upper(),
            SOURCE[380:] + random_words(1, 20) + SOURCE[10:20],
            "la " * 60,
            LONG,
            LONG[15_000:] + LONG[:15_000],
            *(
                random_words((n, 0), n) + COMMON[n % 9 :] + random_words((n, 1), 30)
                for n in range(60)
            ),
        ]
    )
)
# A two-word vocabulary produces heavily overlapping matches of all lengths.
REPETITIVE_ROWS = make_doc_rows(
    random_words(n, 10 + 3 * n, vocabulary=2) for n in range(40)
)[::-1]

SPAN_FINDERS = {
    "suffixes": repeated_spans,
    "sliced suffixes": partial(repeated_spans, slice_suffixes=3),
    "factors": copied_spans,
    "factors of small blocks": partial(copied_spans, block_windows=7),
}
CORPORA = {
    "planted": (SYNTHETIC_ROWS, 50),
    "tangled": (REPETITIVE_ROWS, 12),
    "empty": ([], 50),
}
CASES = [(finder, name) for finder in SPAN_FINDERS for name in ("planted", "tangled")]
CASES += [("suffixes", "empty"), ("factors", "empty")]
QUERIES = [queries.suffix_array_dedup, queries.substring_dedup]


@pytest.fixture(scope="module")
def results(ahead, tables):
    def deduplicate(spark, finder_name, corpus_name):
        rows, window_size = CORPORA[corpus_name]
        docs_df = corpus(spark, rows)
        return remove_spans(
            docs_df, SPAN_FINDERS[finder_name](docs_df, window_size)
        ).collect()

    futures = {case: ahead(deduplicate, *case) for case in CASES}
    return futures | {
        query: ahead(lambda spark, query: query(spark, tables).collect(), query)
        for query in QUERIES
    }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_passage_dedup_matches_brute_force(results, case):
    rows = results[case].result()
    actual = [(row.doc_id, row.n_words, brute_force.words(row.text)) for row in rows]
    assert sort_rows(actual) == sort_rows(
        brute_force.expected_passage_dedup(*CORPORA[case[1]])
    )
    for row in rows:
        assert row.n_removed == row.n_words - len(brute_force.words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert {row[name] for name in CLASHING_COLUMNS} == {"extra"}


def test_preserves_whitespace_in_remaining_text(results):
    rows = results["suffixes", "planted"].result()
    assert [row.text for row in rows if row.doc_id == 3] == ["start\nend  of text"]
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(
        SYNTHETIC_ROWS
    )


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    spans_df = create_df(
        spark, [(0, 0, 0, 1)], "doc_id long, text_key long, start int, end int"
    )
    remove_spans(corpus(spark, REPETITIVE_ROWS), spans_df).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_digest_of_deduplicated_text(results, tables, query):
    deduplicated = brute_force.expected_passage_dedup(
        read_table_rows(tables, "documents", "doc_id", "text"), 50
    )
    expected = [
        (doc_id, n, n - len(words), brute_force.digest(" ".join(words)))
        for doc_id, n, words in deduplicated
    ]
    assert sort_rows(results[query].result()) == sort_rows(expected)
    assert sort_rows(results[query].result()) == sort_rows(get_sql_rows(tables, query))


word_lists = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=40)


@settings(deadline=None, max_examples=300)
@given(word_lists, word_lists, st.integers(1, 6))
def test_rlz_parse_is_greedy_and_finds_duplicates_across_factor_boundaries(
    words, reference, window_size
):
    parse = RelativeParse(" ".join(words).encode(), "\n".join(reference).encode())
    for start, end in parse.factors():
        assert tuple(words[start:end]) in brute_force.windows(reference, end - start)
        assert tuple(words[start : end + 1]) not in brute_force.windows(
            reference, end + 1 - start
        )
    reference_windows = set(brute_force.windows(reference, window_size))
    starts = [
        pos
        for pos, window in enumerate(brute_force.windows(words, window_size))
        if window in reference_windows
    ]
    covered = {pos for span in parse.duplicates(window_size) for pos in range(*span)}
    assert covered == {pos + offset for pos in starts for offset in range(window_size)}
