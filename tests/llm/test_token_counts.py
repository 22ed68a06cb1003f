"""Tests that token counts match the reference tokenizer libraries."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_doc_rows,
    random_words,
    read_table_rows,
    with_edge_case_rows,
)
from undersold.llm import queries
from undersold.llm.piece_counts import PieceCounter, find_single_piece_tokens
from undersold.llm.token_counts import (
    tokenizer_path,
    find_single_token_words,
    with_token_counts,
)

PIECE_MODEL = "piece_bpe_32k.model"
ROWS = with_edge_case_rows(
    make_doc_rows(
        [
            "It's 2024, and they'll say: \"don't!\" ''s ...'t",
            "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| e<|endoftext|>\u0301",
            "wide\u3000space\u2028line\u0085next \u0301lone \u2000quad ǅ ß ﬁ ½ ²",
            random_words(1, 3000),
            *(f"{c} a{c}b{c}{c}1{c}.{c} {c}'S'{c}" for c in map(chr, range(0x190))),
        ]
    )
)


def reference_token_counts(tokenizer_name, rows):
    encode = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode
    return [
        (doc_id, len(encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    docs_df = corpus(spark, ROWS).withColumnRenamed("size", "n_tokens")
    counts_df = with_token_counts(docs_df, tokenizer_path(name))
    assert counts_df.columns == docs_df.columns
    actual = counts_df.select("doc_id", "n_tokens").collect()
    assert sort_rows(actual) == sort_rows(reference_token_counts(name, ROWS))


def test_sentencepiece_counts_match_reference_tokenizer(spark, tables):
    rows = ROWS + read_table_rows(tables, "documents", "doc_id", "text")
    encode = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).encode
    counts_df = with_token_counts(corpus(spark, rows), tokenizer_path(PIECE_MODEL))
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in rows]
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )


def test_fast_path_preserves_counts_for_arbitrary_whitespace():
    model = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    single_piece_tokens = find_single_piece_tokens(model)
    assert "▁the" in single_piece_tokens and "<s>" not in single_piece_tokens
    fast_counter = PieceCounter(model, single_piece_tokens)
    baseline_counter = PieceCounter(model, frozenset())

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from([" ", " " * 9, "▁", "\n", "the", "<s>", "🙂", "7"]))
    )
    def assert_counts_match(parts):
        texts = pa.array(["".join(parts)])
        assert fast_counter.count(texts) == baseline_counter.count(texts)

    assert_counts_match()


def test_single_token_words_exclude_entries_unreachable_by_merges():
    # In this synthetic vocabulary "b" and "c" merge first, so "abc" encodes as two tokens.
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_single_token_words(tokenizer) == set(vocab) - {"abc"}


def test_empty_input_returns_no_rows(spark):
    assert (
        with_token_counts(
            corpus(spark, []), tokenizer_path(queries.TOKENIZER)
        ).collect()
        == []
    )


def test_query_counts_tokens_for_every_document(spark, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for (_, text), (doc_id, n_tokens) in zip(
            rows, reference_token_counts(queries.TOKENIZER, rows)
        )
    ]
    assert sort_rows(queries.token_counts(spark, tables).collect()) == sort_rows(
        expected
    )
