"""End-to-end tests for the corpus pipeline, feeding each stage the previous stage's output."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import arrow
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_words
from undersold.llm.scratch import keep

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, n_words string"
)
QUESTION = random_words("question", 20)
PASSAGE = random_words("passage", 60)
FIRST = random_words("first", 200)
CLEAN_DOCS = {doc_id: random_words(doc_id, 100 + doc_id) for doc_id in range(100, 112)}
LOW_QUALITY_DOCS = {
    doc_id: [f"{word}###" for word in random_words(doc_id, 100)]
    for doc_id in range(200, 206)
}
SYNTHETIC_DOCS = {
    1: FIRST + PASSAGE,
    2: FIRST + PASSAGE,
    3: FIRST[:100] + ["edited"] + FIRST[101:] + PASSAGE,
    4: random_words(4, 150) + PASSAGE,
    5: PASSAGE,
    6: random_words(6, 100) + QUESTION,
    7: random_words(7, 30_000) + QUESTION,
    None: random_words(None, 80),
}


def document(doc_id, text):
    text = " ".join(text) if isinstance(text, list) else text
    return (
        doc_id,
        text,
        None,
        f"src{doc_id % 2}" if doc_id else None,
        text and len(text) or None,
        "extra",
    )


ROWS = [
    document(*row)
    for row in [
        *(SYNTHETIC_DOCS | CLEAN_DOCS | LOW_QUALITY_DOCS).items(),
        *enumerate(EDGE_CASE_TEXTS, 900),
    ]
]
ROWS.append(ROWS[0])


@pytest.fixture(scope="module")
def results(ahead, small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id != 205
    ]
    pq.write_table(
        arrow(labels, "doc_id long, quality int"), data_dir / "labels.parquet"
    )
    benchmark = arrow([(0, " ".join(QUESTION))], "item_id long, text string")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")

    def run_stages(spark, rows):
        docs = corpus(spark, rows, DOCUMENTS_SCHEMA)
        outputs = []
        for _, stage in corpus_pipeline.STAGES:
            input_docs = docs
            docs = keep(stage(spark, docs, str(data_dir)), "stage")
            assert docs.dtypes[: len(input_docs.dtypes)] == input_docs.dtypes
            outputs.append(docs.collect())
        return outputs

    return {
        "planted": ahead(run_stages, ROWS),
        "empty": ahead(run_stages, []),
        "sample": ahead(
            lambda spark: corpus_pipeline.run(spark, small_tables).collect()
        ),
    }


def test_each_stage_drops_expected_documents(results):
    *cleaning_outputs, mix_rows = results["planted"].result()
    expected_ids = {*SYNTHETIC_DOCS, *CLEAN_DOCS}
    for rows, dropped_ids in zip(cleaning_outputs, [set(), {2, 3}, {5}, {6}]):
        expected_ids -= dropped_ids
        assert {row.doc_id for row in rows} == expected_ids
    assert len(cleaning_outputs[-1]) == len(expected_ids)
    assert {row[:-2] for row in mix_rows} <= set(map(tuple, cleaning_outputs[-1]))


def test_passage_dedup_modifies_only_later_document(results):
    modified_rows = {row[:6] for row in results["planted"].result()[2]} - set(ROWS)
    assert modified_rows == {document(4, " ".join(random_words(4, 150)) + " ")}


def test_all_stages_handle_empty_corpus(results):
    assert results["empty"].result() == [[]] * 5


def test_sample_mix_has_no_near_duplicates_or_repeated_passages(results):
    mix_rows = results["sample"].result()
    rows = sorted({(row.doc_id, row.text) for row in mix_rows})
    assert len(rows) > 50 and len({row.position for row in mix_rows}) == len(mix_rows)
    assert all(
        doc_id == canonical_id
        for doc_id, _, canonical_id in brute_force.near_duplicate_groups(rows, 5)
    )
    assert all(
        n_words == len(retained_words)
        for _, n_words, retained_words in brute_force.expected_passage_dedup(rows, 50)
    )
