"""Anchor selection and span removal, shared by both passage deduplication methods.

A window is ``min_words`` consecutive words. Its anchor is its minimiser: of the shorter n-grams
inside it, the one with the smallest hash. Equal windows have equal anchors at the same offset,
and adjacent windows usually share an anchor. So a window can repeat only if its anchor does, and
only about one position in eighteen has to be shuffled to find the candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, count, struct

from undersold.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    chunk_by_size,
    find_runs,
    sliding_reduce,
    window_hashes,
)
from undersold.llm.batches import BLOCK_BYTES, iter_text_blocks, text_sizes
from undersold.llm.corpus import DOCUMENT_KEY, join_document_results, select_keyed_texts
from undersold.llm.hot_keys import with_group_aggregates
from undersold.llm.scratch import ScratchDirectory
from undersold.llm.words import TokenizedTexts
from undersold.operators.frames import with_costly_column

MIN_WORDS = 50

_ANCHORS_SCHEMA = (
    "doc_id long, text_key long, anchor long, position int, first int, windows int"
)
_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
_LOW_32_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """The shared anchors of a block of texts, with word positions relative to the block."""

    row: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray
    position: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def texts_with_shared_anchors(
    docs: DataFrame, min_words: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return texts that may share a window with another document, each with an ``anchors`` array.

    Each entry holds the ``anchor`` hash, its ``occurrences`` in the corpus, its ``position``, the
    start of the ``first`` window that selected it, and the number of such ``windows``.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    anchors = scratch.store(
        texts.mapInArrow(
            lambda batches: _extract_anchors(batches, min_words), _ANCHORS_SCHEMA
        )
    )
    anchor_stats = with_group_aggregates(
        anchors,
        ["anchor"],
        occurrences=count("*"),
        earliest=F.min("doc_id"),
        latest=F.max("doc_id"),
    )
    entry = struct("anchor", "occurrences", "position", "first", "windows")
    shared_anchors = anchor_stats.filter(col("earliest") < col("latest"))
    anchors_by_doc = shared_anchors.groupBy(*DOCUMENT_KEY).agg(
        collect_set(entry).alias("anchors")
    )
    return texts.join(anchors_by_doc.hint("shuffle_hash"), DOCUMENT_KEY)


def read_anchors(block: pa.RecordBatch, words: TokenizedTexts) -> Anchors:
    """Read the ``anchors`` column from a block of ``texts_with_shared_anchors`` output."""
    row = pc.list_parent_indices(block["anchors"]).to_numpy()
    fields = (field.to_numpy() for field in block["anchors"].flatten().flatten())
    anchor, occurrences, position, first, windows = fields
    doc_offset = words.firsts[row]
    return Anchors(
        row, anchor, occurrences, doc_offset + position, doc_offset + first, windows
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the word spans ``[start, end)`` from their documents.

    Every row of ``docs`` is retained. Its remaining ``text`` keeps its original whitespace, and
    null text stays null. Adds ``n_words`` (before removal), ``n_removed`` and the merged
    ``removed_spans``, replacing any existing columns with those names.
    """

    @arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = chunk_by_size(text_sizes(texts), BLOCK_BYTES)
        return pa.concat_arrays(
            [
                _remove_spans_from_texts(texts[chunk], span_lists[chunk])
                for chunk in chunks
            ]
        )

    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined = join_document_results(docs, spans_by_doc.hint("shuffle_hash"), "left")
    joined = with_costly_column(
        joined, "cut", remove_spans_udf("document.text", "spans")
    )
    document = (
        col("document")
        .withField("text", coalesce("cut.text", "document.text"))
        .withField("n_words", col("cut.n_words"))
        .withField("n_removed", col("cut.n_removed"))
        .withField("removed_spans", col("cut.spans"))
    )
    return joined.select(document.alias("document")).select("document.*")


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(min_words // 3, 1)
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(block["text"])
        hashes = window_hashes(words.hashes(), anchor_words)
        # Pack the position into the low 32 bits, so the minimum also gives the leftmost argmin.
        packed = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        row, window = words.windows(min_words)
        minimisers = sliding_reduce(packed, min_words - anchor_words + 1, np.minimum)[
            window
        ]
        starts, lengths = find_runs(minimisers)
        row, position = row[starts], (minimisers[starts] & _LOW_32_MASK).view(np.int64)
        yield pa.record_batch(
            {
                **{name: block[name].take(row) for name in DOCUMENT_KEY},
                "anchor": hashes[position].view(np.int64),
                "position": (position - words.firsts[row]).astype(np.int32),
                "first": (window[starts] - words.firsts[row]).astype(np.int32),
                "windows": lengths.astype(np.int32),
            }
        )


def _remove_spans_from_texts(texts: pa.Array, span_lists: pa.Array) -> pa.StructArray:
    """Remove each text's spans. Unchanged texts are returned as null to avoid serializing them."""
    words = TokenizedTexts(texts)
    # Leave a one-position gap after each text so spans from different texts cannot merge.
    doc_offsets = words.firsts + np.arange(len(texts))
    shift = doc_offsets[pc.list_parent_indices(span_lists).to_numpy()]
    starts, ends = merge_spans(
        *(shift + field.to_numpy() for field in span_lists.flatten().flatten())
    )
    row = np.searchsorted(doc_offsets, starts, "right") - 1
    starts = starts - doc_offsets[row]
    ends = ends - doc_offsets[row]
    span_offsets = lengths_to_offsets(np.bincount(row, minlength=len(texts)))

    cleaned_texts = [None] * len(texts)
    for doc_index in np.unique(row):
        doc_slice = slice(span_offsets[doc_index], span_offsets[doc_index + 1])
        cleaned_texts[doc_index] = _text_without_spans(
            words, doc_index, starts[doc_slice], ends[doc_slice]
        )
    removed_counts = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    spans = pa.StructArray.from_arrays(
        np.array([starts, ends], np.int32), ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(span_offsets, spans)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), words.counts, removed_counts, spans],
        ["text", "n_words", "n_removed", "spans"],
    )


def _text_without_spans(
    words: TokenizedTexts, row: int, starts: np.ndarray, ends: np.ndarray
) -> str:
    """Return the row's text with each span and its trailing whitespace removed."""
    word_starts = words.starts[words.firsts[row] :][: words.counts[row]]
    boundaries = np.append(word_starts, words.text_offsets[row + 1] - 1)
    retained_ranges = zip(
        [words.text_offsets[row], *boundaries[ends]],
        [*boundaries[starts], boundaries[-1]],
    )
    return b"".join(words.data[start:end] for start, end in retained_ranges).decode(
        errors="replace"
    )
