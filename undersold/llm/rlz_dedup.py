"""Duplicate passage detection using relative Lempel-Ziv (RLZ) parsing.

Candidate text ranges are split into overlapping blocks. An index over all blocks maps each window
hash to the earliest block containing it. Each block is then greedily factorized against its
reference blocks from the index, comparing actual words rather than hashes. Long factors are
duplicate spans. Greedy parsing can split a duplicate in two, so factor boundaries are also checked.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, struct

from undersold.llm.arrays import (
    merge_spans,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from undersold.llm.batches import iter_text_blocks
from undersold.llm.corpus import DOCUMENT_KEY
from undersold.llm.hot_keys import join_lookup, with_group_aggregates
from undersold.llm.passages import (
    MIN_WORDS,
    read_anchors,
    remove_spans,
    texts_with_shared_anchors,
)
from undersold.llm.scratch import ScratchDirectory, keep
from undersold.llm.words import TokenizedTexts

_BLOCKS_SCHEMA = "doc_id long, text_key long, first int, text binary"
_WINDOWS_SCHEMA = "window long, doc_id long, block long"
_SPANS_SCHEMA = "doc_id long, text_key long, start int, end int"

Span = tuple[int, int]


def remove_copied_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. All rows are preserved, with the output columns of ``remove_spans``. Null,
    empty and short texts are unchanged. Rows sharing an id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Long texts are never truncated.
    Empty input returns no rows.
    """
    return remove_spans(docs, copied_spans(docs, min_words))


def copied_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, block_windows: int = 256
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``text_key``, ``start`` and ``end``.

    Spans may overlap. ``block_windows`` limits the windows per block, and therefore the number of
    references per block. It does not affect which words are covered.
    """
    with ScratchDirectory(docs.sparkSession, "factors") as scratch:
        texts = texts_with_shared_anchors(docs, min_words, scratch)
        blocks = texts.mapInArrow(
            lambda batches: _blocks(batches, min_words, block_windows), _BLOCKS_SCHEMA
        )
        blocks = scratch.store(
            blocks.withColumn("block", monotonically_increasing_id())
        )

        windows = blocks.mapInArrow(
            lambda batches: _hash_windows(batches, min_words), _WINDOWS_SCHEMA
        )
        # Break ties deterministically so a retried task writes the same pairs to the shuffle.
        earliest_block = min_by("block", struct("doc_id", "block"))
        indexed = with_group_aggregates(
            windows, ["window"], earliest=F.min("doc_id"), reference=earliest_block
        )
        duplicate_windows = indexed.filter(col("earliest") < col("doc_id"))
        pairs = scratch.store(duplicate_windows.select("block", "reference").distinct())

        references = blocks.select(
            col("block").alias("reference"), col("text").alias("known")
        )
        text_pairs = join_lookup(pairs, references, ["reference"]).join(blocks, "block")
        return keep(
            text_pairs.mapInArrow(
                lambda batches: _extract_copied_spans(batches, min_words), _SPANS_SCHEMA
            ),
            "copied-spans",
        )


class RelativeParse:
    """Word-level RLZ parse of a text against a reference."""

    def __init__(self, text: bytes, reference: bytes) -> None:
        words = text.split()
        self._size = len(words)
        self._text = b" %b " % b" ".join(words)
        self._reference = b" %b " % b" ".join(reference.split())
        self._letters_before = list(accumulate(map(len, words), initial=0))

    def factors(self) -> Iterator[Span]:
        """Yield the longest word spans that occur in the reference, greedily from left to right.

        A word missing from the reference is a literal and is not part of any factor.
        """
        start = 0
        while start < self._size:
            end = self._longest_match(start)
            if end > start:
                yield start, end
            start = max(end, start + 1)

    def duplicates(self, min_words: int) -> list[Span]:
        """Return spans covering exactly the windows of ``min_words`` words found in the reference.

        Each such window lies within one factor or two adjacent factors, because a factor that
        starts inside the window extends at least to the window's end.
        """
        factors = list(self.factors())
        spans = [(start, end) for start, end in factors if end - start >= min_words]
        for (start, boundary), (next_start, end) in pairwise(factors):
            if boundary == next_start and end - start > min_words:
                min_start = max(start, boundary - min_words) + 1
                candidate_starts = range(min_start, min(boundary, end - min_words + 1))
                match_starts = [
                    pos
                    for pos in candidate_starts
                    if self._occurs(pos, pos + min_words)
                ]
                if match_starts:
                    spans.append((match_starts[0], match_starts[-1] + min_words))
        return spans

    def _occurs(self, start: int, end: int) -> bool:
        offsets = self._letters_before
        return (
            self._text[offsets[start] + start : offsets[end] + end + 1]
            in self._reference
        )

    def _longest_match(self, start: int) -> int:
        """Find the end of the longest match using galloping search followed by binary search."""
        end, step = start, 1
        while end < self._size:
            probe_end = min(start + step, self._size)
            if not self._occurs(start, probe_end):
                candidate_ends = range(end + 1, probe_end)
                return end + bisect_left(
                    candidate_ends, True, key=lambda e: not self._occurs(start, e)
                )
            end, step = probe_end, 2 * step * step
        return end


def _blocks(
    batches: Iterator[pa.RecordBatch], min_words: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    """Split texts so each window with a shared anchor is fully contained in exactly one block."""
    for batch in iter_text_blocks(batches):
        words = TokenizedTexts(batch["text"])
        anchors = read_anchors(batch, words)
        # Adding the row index leaves a gap after each text, so spans never merge across texts.
        shifted_starts = anchors.first + anchors.row
        starts, ends = merge_spans(shifted_starts, shifted_starts + anchors.windows)
        block_counts = -((starts - ends) // block_windows)
        span_idx = parent_indices(block_counts)
        block_starts = starts[span_idx] + block_windows * concat_ranges(0, block_counts)
        block_ends = (
            np.minimum(block_starts + block_windows, ends[span_idx]) + min_words - 1
        )
        row_idx = (
            np.searchsorted(words.firsts + np.arange(len(batch)), block_starts, "right")
            - 1
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                "first": (block_starts - row_idx - words.firsts[row_idx]).astype(
                    np.int32
                ),
                "text": words.passages(block_starts - row_idx, block_ends - row_idx),
            }
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches):
        words = TokenizedTexts(batch["text"])
        row_idx, window_starts = words.windows(min_words)
        hashes = window_hashes(words.hashes(), min_words)[window_starts].view(np.int64)
        keys = {name: batch[name].take(row_idx) for name in ("doc_id", "block")}
        yield pa.record_batch({"window": hashes, **keys})


def _extract_copied_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches):
        parses = map(
            RelativeParse, batch["text"].to_pylist(), batch["known"].to_pylist()
        )
        spans = [
            (i, *span)
            for i, parse in enumerate(parses)
            for span in parse.duplicates(min_words)
        ]
        row_idx, starts, ends = np.array(spans, np.int32).reshape(-1, 3).T
        block_starts = batch["first"].to_numpy()[row_idx]
        keys = {name: batch[name].take(row_idx) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**keys, "start": block_starts + starts, "end": block_starts + ends}
        )
