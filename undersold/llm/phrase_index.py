"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. A segment holds a few megabytes of whole texts and has a
postings list for each of its terms, so no list grows with the corpus, however common the word.
A search decodes only the postings of its query terms. In each segment it starts from a phrase's
rarest term and intersects the other lists, shifted by their offsets, in ascending frequency order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length
from pyspark.sql.pandas.types import from_arrow_schema

from undersold.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    encode_varints,
    chunk_by_size,
    concat_ranges,
    decode_varints,
)
from undersold.llm.batches import iter_text_blocks
from undersold.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from undersold.llm.scratch import materialize_table
from undersold.llm.words import ALPHANUMERIC, TokenizedTexts
from undersold.session import scratch_path

# Each row is a term's postings list or, if term is null, a document. ``size`` counts its positions.
_ENTRIES_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "gaps": pa.binary(),
        "size": pa.int64(),
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "segment long, row long, doc_id long, item_id string, start long, end long"
)
_CANDIDATE_BATCH_SIZE = 1 << 18
_NO_TERM = -1
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. Words are runs of letters and digits, with A to Z lower-cased.

    All non-ASCII characters count as letters. Every input row is a separate document, identified
    by ``segment`` and ``row``, even if it is a duplicate or has no id. Null and empty texts have
    no words, texts are never truncated, and other columns are ignored.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 6 << 20
    ) -> "PhraseIndex":
        """Index every word into a new directory (shared scratch by default) without a shuffle."""
        entries = select_keyed_texts(docs).mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes),
            from_arrow_schema(_ENTRIES_SCHEMA),
        )
        return cls(
            materialize_table(
                entries, path or scratch_path(docs.sparkSession, "phrase-index")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an index written by ``build``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's ``segment``, ``row``, ``doc_id``, ``text_key`` and ``n_words``."""
        doc_entries = self.entries.where(col("row").isNotNull())
        return doc_entries.select(
            "segment", "row", *DOCUMENT_KEY, col("size").alias("n_words")
        )

    def search(
        self,
        items: DataFrame,
        window_words: int,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Search all documents for the sliding windows of each item's ``text``.

        Args:
            items: Rows of ``item_id`` and ``text``. An item without words matches nothing.
            window_words: Number of consecutive words per window. A shorter item is one window.
            slop: Maximum total number of extra words between the words of a window. Use 0 for
                exact phrase search.
            block_bytes: Items are broadcast and searched in blocks of this many bytes of text.

        Returns:
            One row per contiguous span of a document covered by matches of a single item:
            ``segment``, ``row``, ``doc_id``, ``item_id`` as a string, and the word range
            ``[start, end)``.
        """
        if window_words < 1 or slop < 0:
            raise ValueError("A window needs a word, and slop can't be negative")
        blocks = _iter_item_blocks(items, block_bytes)
        matches = [
            self._search_block(_extract_phrases(block, window_words), slop)
            for block in blocks
        ]
        return reduce(
            DataFrame.union,
            matches or [items.sparkSession.createDataFrame([], _MATCHES_SCHEMA)],
        )

    def _search_block(self, phrases: "_Phrases", slop: int) -> DataFrame:
        spark = self.entries.sparkSession
        broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))
        term_lookup = pa.table(
            {"term": phrases.terms, "number": np.arange(len(phrases.terms))}
        )
        entries = self.entries.join(
            broadcast(spark.createDataFrame(term_lookup)), "term", "left"
        )
        relevant_entries = entries.where(
            col("number").isNotNull() | col("row").isNotNull()
        )

        def search_segment(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, _Phrases(*broadcast_phrases.value), slop)

        segments = relevant_entries.drop("term", "text_key").groupBy("segment")
        return segments.applyInArrow(search_segment, _MATCHES_SCHEMA)


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, block in enumerate(
        iter_text_blocks(batches, segment_bytes), first_segment
    ):
        words = TokenizedTexts(block["text"], ALPHANUMERIC, lower=True)
        keys = {name: block[name] for name in DOCUMENT_KEY}
        yield _make_entry_batch(
            segment, size=words.counts, row=np.arange(len(block)), **keys
        )

        encoded = words.spellings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        sizes = np.bincount(term_ids)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _LOW_32_MASK
        gaps = np.diff(positions, prepend=0)
        list_starts = lengths_to_offsets(sizes)[:-1]
        gaps[list_starts] = positions[list_starts]
        yield _make_entry_batch(
            segment,
            size=sizes,
            term=encoded.dictionary,
            gaps=encode_varints(gaps, sizes),
        )


def _make_entry_batch(segment: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    num_rows = len(columns["size"])
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _ENTRIES_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, **columns, "segment": np.full(num_rows, segment)},
        _ENTRIES_SCHEMA,
    )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    rows = items.select(col("item_id").cast("string"), col("text").cast("binary"))
    for item_id, text in rows.where(length("text") > 0).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


class _Phrases(NamedTuple):
    """The distinct windows of a block of items, as rows of term ids, and each window's items."""

    terms: pa.Array
    table: np.ndarray
    item_ids: pa.Array
    holders: np.ndarray
    holder_counts: np.ndarray


def _extract_phrases(items: list[tuple[str, bytes]], window_words: int) -> _Phrases:
    item_ids, texts = zip(*items)
    encoded_ids = pa.array(item_ids, pa.string()).dictionary_encode(
        null_encoding="encode"
    )
    words = TokenizedTexts(pa.array(texts, pa.binary()), ALPHANUMERIC, lower=True)
    encoded_terms = words.spellings().dictionary_encode()
    widths = np.minimum(words.counts, window_words)
    window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    item = parent_indices(window_counts)
    offsets = np.arange(widths.max(initial=1))
    positions = concat_ranges(words.firsts, window_counts)[:, None] + offsets
    table = encoded_terms.indices.to_numpy().take(positions, mode="clip")
    table[offsets >= widths[item, None]] = _NO_TERM
    table, phrase = np.unique(table, axis=0, return_inverse=True)
    phrase_item_pairs = np.unique(
        phrase.ravel() << 32 | encoded_ids.indices.to_numpy()[item]
    )
    item_counts = np.bincount(phrase_item_pairs >> 32)
    return _Phrases(
        encoded_terms.dictionary,
        table,
        encoded_ids.dictionary,
        phrase_item_pairs & _LOW_32_MASK,
        item_counts,
    )


class _Postings:
    """A segment's postings for the query terms, as one sorted array of (term, position) keys."""

    def __init__(self, entries: pa.Table, num_terms: int) -> None:
        entries = entries.sort_by("number")
        term_ids = entries["number"].to_numpy()
        sizes = entries["size"].to_numpy()
        prefix_sums = lengths_to_offsets(decode_varints(entries["gaps"]).view(np.int64))
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
        )
        self._keys = np.append(keys, (num_terms + 1) << 32)
        self.sizes = np.zeros(num_terms + 1, np.int64)
        self.sizes[term_ids] = sizes
        self._offsets = lengths_to_offsets(self.sizes)
        # Treat the padding of short phrases as more frequent than any term, so it sorts last.
        self.sizes[_NO_TERM] = len(self._keys)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated postings lists of the given terms."""
        return (
            self._keys[concat_ranges(self._offsets[term_ids], self.sizes[term_ids])]
            & _LOW_32_MASK
        )

    def distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's forward distance to its term; past the segment end if absent."""
        search_keys = term_ids.astype(np.int64) << 32 | positions
        distance = self._keys[np.searchsorted(self._keys, search_keys)] - search_keys
        return np.where(term_ids == _NO_TERM, 0, distance)


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    docs = segment.filter(pc.is_valid(segment["row"])).sort_by("row")
    postings = _Postings(segment.filter(pc.is_null(segment["row"])), len(phrases.terms))
    doc_offsets = lengths_to_offsets(docs["size"].to_numpy())
    item_offsets = lengths_to_offsets(phrases.holder_counts)
    starts = ends = np.empty(0, np.int64)
    for phrase, start, end in _find_phrase_matches(phrases, postings, slop):
        row = np.searchsorted(doc_offsets, start, "right") - 1
        counts = np.where(end <= doc_offsets[row + 1], phrases.holder_counts[phrase], 0)
        item = phrases.holders[concat_ranges(item_offsets[phrase], counts)]
        match = parent_indices(counts)
        # Shift by item and row so spans from different items or documents cannot merge.
        shift = (item << 32) + row[match]
        starts, ends = merge_spans(
            np.append(starts, shift + start[match]), np.append(ends, shift + end[match])
        )
    shifted_offsets = doc_offsets + np.arange(len(doc_offsets))
    row = np.searchsorted(shifted_offsets, starts & _LOW_32_MASK, "right") - 1
    return pa.table(
        {
            **{name: docs[name].take(row) for name in ("segment", "row", "doc_id")},
            "item_id": phrases.item_ids.take(starts >> 32),
            "start": (starts & _LOW_32_MASK) - shifted_offsets[row],
            "end": (ends & _LOW_32_MASK) - shifted_offsets[row],
        }
    )


def _find_phrase_matches(
    phrases: _Phrases, postings: _Postings, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase, start and end of each match, processing candidates in bounded batches."""
    table = phrases.table
    offsets_by_frequency = np.argsort(postings.sizes[table], axis=1)
    rarest_terms = table[np.arange(len(table)), offsets_by_frequency[:, 0]]
    candidate_counts = postings.sizes[rarest_terms]
    for chunk in chunk_by_size(
        candidate_counts * (slop + 1) * phrases.holder_counts, _CANDIDATE_BATCH_SIZE
    ):
        phrase = chunk.start + parent_indices(candidate_counts[chunk])
        start = (
            postings.positions(rarest_terms[chunk]) - offsets_by_frequency[phrase, 0]
        )
        phrase = np.repeat(phrase, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase = phrase[start >= 0]
        start = start[start >= 0]
        for rank in range(1, table.shape[1]):
            offset = offsets_by_frequency[phrase, rank]
            within_slop = (
                postings.distance(table[phrase, offset], start + offset) <= slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
        yield _match_terms_in_order(table, postings, phrase, start, slop)


def _match_terms_in_order(
    table: np.ndarray,
    postings: _Postings,
    phrase: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep candidates whose terms occur in order within ``slop``, and find their earliest ends."""
    skipped = np.zeros_like(start)
    for offset in range(table.shape[1] if slop else 0):
        skipped += postings.distance(table[phrase, offset], start + offset + skipped)
        within_slop = skipped <= (slop if offset else 0)
        phrase = phrase[within_slop]
        start = start[within_slop]
        skipped = skipped[within_slop]
    return phrase, start, start + skipped + (table[phrase] != _NO_TERM).sum(axis=1)
