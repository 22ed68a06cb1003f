"""Tests for phrase and proximity search in the positional index, and for contamination detection."""

import pytest

from tests.builders import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_doc_rows,
    random_words,
    get_sql_rows,
    read_table_rows,
    with_edge_case_rows,
)
from undersold.llm import queries
from undersold.llm.decontamination import contamination_report, drop_contaminated
from undersold.llm.phrase_index import PhraseIndex

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = random_words("question", 30)
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[10:] + random_words("answer", 5))),
    (9, "A short, short item"),
    (3, "la " * 20),
    (4, None),
    (5, " ?! "),
    (None, "one"),
]
ROWS = with_edge_case_rows(
    make_doc_rows(
        [
            random_words(0, 100) + QUESTION[:13] + random_words(1, 147),
            random_words(2, 100) + QUESTION[:13] + random_words(3, 148),
            QUESTION[:12] + ["other"] + QUESTION[12:24],
            ",\n".join(QUESTION * 2).replace("w", "W"),
            "not a SHORT short-item? a short",
            "short item",
            random_words(4, 30_000) + QUESTION,
        ]
    )
)
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(corpus(spark, ROWS), path, segment_bytes=4000)
    return PhraseIndex.load(spark, path)


@pytest.mark.parametrize(
    "items", [ITEMS, ITEMS[4:6], []], ids=["all", "wordless", "none"]
)
def test_contamination_report_matches_brute_force(spark, index, items):
    report = contamination_report(
        index, create_df(spark, items, BENCHMARK_SCHEMA)
    ).select(*REPORT_COLUMNS)
    assert sort_rows(report.collect()) == sort_rows(
        brute_force.expected_contamination(ROWS, items)
    )


def covered_words(doc_words, item_words, width, slop):
    """Return the word positions covered by each match, from its start to its earliest end."""
    covered = set()
    for ngram in brute_force.windows(item_words, min(width, len(item_words))):
        for start in (pos for pos, word in enumerate(doc_words) if word == ngram[0]):
            candidates = iter(
                enumerate(doc_words[start : start + len(ngram) + slop], start)
            )
            positions = [
                next((pos for pos, word in candidates if word == term), None)
                for term in ngram
            ]
            if positions[-1] is not None:
                covered.update(range(start, positions[-1] + 1))
    return covered


@pytest.mark.parametrize("slop", [0, 2])
def test_batched_search_matches_brute_force(spark, slop):
    texts = [random_words(n, 2 * n, vocabulary=4) for n in range(40)]
    items = [random_words(("item", n), n, vocabulary=4) for n in (1, 3, 4, 9)]
    index = PhraseIndex.build(corpus(spark, make_doc_rows(texts)))
    matches_df = index.search(
        create_df(spark, make_doc_rows(items), BENCHMARK_SCHEMA),
        4,
        slop,
        block_bytes=100,
    )
    positions = [
        (match.doc_id, int(match.item_id), pos)
        for match in matches_df.collect()
        for pos in range(match.start, match.end)
    ]
    assert sorted(positions) == [
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in sorted(covered_words(text, item, 4, slop))
    ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_drops_only_contaminated_rows(spark, rows):
    docs = corpus(spark, rows)
    clean_df = drop_contaminated(docs, create_df(spark, ITEMS, BENCHMARK_SCHEMA))
    expected = [
        row
        for row, (*_, is_contaminated) in zip(
            rows, brute_force.expected_contamination(rows, ITEMS)
        )
        if not is_contaminated
    ]
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_contamination_query_reports_every_document(spark, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    reports = brute_force.expected_contamination(
        rows, read_table_rows(tables, "benchmark", "item_id", "text")
    )
    expected = [
        (*fields, len(ids), brute_force.digest(",".join(ids)), is_contaminated)
        for *fields, ids, is_contaminated in reports
    ]
    assert any(is_contaminated for *_, is_contaminated in expected)
    actual = sort_rows(queries.benchmark_contamination(spark, tables).collect())
    assert actual == sort_rows(expected)
    assert actual == sort_rows(get_sql_rows(tables, queries.benchmark_contamination))
