"""Duplicate passage detection using a sparse suffix array.

Only suffixes that start at a minimizer are retained, each with the surrounding words covered by
its windows. Spark sorts them by anchor; each task then completes the sort word by word and
compares adjacent suffixes to find how far each match extends to the right. Repeating this on the
words before the anchor extends the match to the left. Suffixes that match over a full window
contain the same passage, which is removed from all but the earliest document.

Frequent anchors are salted into slices. Each slice forwards only the earliest document's
occurrences of each window, and these are compared across slices so no duplicates are missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, xxhash64

from undersold.llm.arrays import chunk_by_size, find_runs, window_hashes
from undersold.llm.batches import iter_text_blocks, iter_group_aligned_blocks
from undersold.llm.corpus import DOCUMENT_KEY
from undersold.llm.hot_keys import with_group_aggregates
from undersold.llm.passages import (
    MIN_WORDS,
    read_anchors,
    remove_spans,
    texts_with_shared_anchors,
)
from undersold.llm.scratch import ScratchDirectory, keep
from undersold.llm.words import TokenizedTexts

_SUFFIX_SCHEMA = "doc_id long, text_key long, anchor long, occurrences long, position int, lead int, text binary"
_MATCH_SCHEMA = (
    "doc_id long, text_key long, start int, end int, anchor long, window long"
)
_BUCKET_KEY = ["anchor", "slice"]
_WORDS_PER_BLOCK = 1 << 19


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All rows are preserved,
    with the output columns of ``remove_spans``. Null, empty and short texts are unchanged. Rows
    sharing an id are not deduplicated against each other, and rows with a null id are excluded
    from matching. Long texts are never truncated. Empty input returns no rows.
    """
    return remove_spans(docs, repeated_spans(docs, min_words))


def repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, slice_suffixes: int = 500
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``text_key``, ``start`` and ``end``.

    Spans may overlap. ``slice_suffixes`` is the approximate number of an anchor's suffixes sorted
    together in one slice. It does not affect which words are covered.
    """
    with ScratchDirectory(docs.sparkSession, "suffixes") as scratch:
        texts = texts_with_shared_anchors(docs, min_words, scratch)
        suffixes = texts.mapInArrow(
            lambda batches: _extract_suffixes(batches, min_words), _SUFFIX_SCHEMA
        )
        num_slices = ceil(col("occurrences") / slice_suffixes)
        salt_hash = xxhash64(*DOCUMENT_KEY, "position")
        sorted_suffixes = (
            suffixes.withColumns(
                {"slice": pmod(salt_hash, num_slices), "sliced": num_slices > 1}
            )
            .drop("occurrences")
            .repartition(*_BUCKET_KEY)
            .sortWithinPartitions(*_BUCKET_KEY)
        )
        matches = scratch.store(
            sorted_suffixes.mapInArrow(
                lambda batches: _find_duplicate_spans(batches, min_words), _MATCH_SCHEMA
            )
        )

        candidates = matches.filter(col("window").isNotNull())
        candidates = with_group_aggregates(
            candidates, ["anchor", "window"], earliest=F.min("doc_id")
        )
        cross_slice_duplicates = candidates.filter(
            col("earliest") < col("doc_id")
        ).drop("earliest")
        spans = matches.filter(col("window").isNull()).unionByName(
            cross_slice_duplicates
        )
        return keep(spans.select(*DOCUMENT_KEY, "start", "end"), "repeated-spans")


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shared anchor with the text of its windows, starting ``lead`` words before it."""
    for batch in iter_text_blocks(batches):
        words = TokenizedTexts(batch["text"])
        anchors = read_anchors(batch, words)
        for chunk in chunk_by_size(anchors.windows + min_words, _WORDS_PER_BLOCK):
            row_idx, anchor, occurrences, positions, starts, window_counts = (
                field[chunk] for field in anchors
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                    "anchor": anchor,
                    "occurrences": occurrences,
                    "position": (positions - words.firsts[row_idx]).astype(np.int32),
                    "lead": (positions - starts).astype(np.int32),
                    "text": words.passages(
                        starts, starts + window_counts + min_words - 1
                    ),
                }
            )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate spans, then cross-slice candidates with their ``window`` hash."""
    for batch in iter_group_aligned_blocks(batches, _BUCKET_KEY):
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        lead = batch["lead"].to_numpy()
        is_duplicate, is_earliest = _compare_windows(batch, words, hashes, min_words)
        positions = batch["position"].to_numpy()

        row_idx, run_bounds = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        row_idx = row_idx[::2]
        min_lead = run_bounds[::2]
        max_lead = run_bounds[1::2] - 1
        nulls = pa.nulls(len(row_idx), pa.int64())
        starts = positions[row_idx] - max_lead
        ends = positions[row_idx] - min_lead + min_words
        yield _build_match_batch(batch, row_idx, starts, ends, nulls, nulls)

        row_idx, window_lead = np.nonzero(
            is_earliest & np.asarray(batch["sliced"])[:, None]
        )
        if len(row_idx):
            window_keys = window_hashes(hashes, min_words)[
                words.firsts[row_idx] + lead[row_idx] - window_lead
            ]
            starts = positions[row_idx] - window_lead
            anchors = batch["anchor"].take(row_idx)
            yield _build_match_batch(
                batch,
                row_idx,
                starts,
                starts + min_words,
                anchors,
                window_keys.view(np.int64),
            )


def _compare_windows(
    batch: pa.RecordBatch, words: TokenizedTexts, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that do and do not occur in an earlier document of the batch.

    Both masks are indexed by suffix and by the number of words in the window before the anchor.
    """
    doc_ids = batch["doc_id"].to_numpy()
    lead = batch["lead"].to_numpy()
    anchor_idx = words.firsts + lead
    suffix_lengths = words.counts - lead
    forward = _SortedSuffixes(hashes, anchor_idx, suffix_lengths, step=1)
    backward = _SortedSuffixes(hashes, anchor_idx - 1, lead, step=-1)
    is_duplicate, is_earliest = np.zeros((2, len(batch), lead.max() + 1), bool)
    for window_lead in range(lead.max() + 1):
        row_idx = np.flatnonzero(
            (lead >= window_lead) & (suffix_lengths >= min_words - window_lead)
        )
        passage_ids = forward.classes(min_words - window_lead) * len(
            batch
        ) + backward.classes(window_lead)
        row_idx = row_idx[np.argsort(passage_ids[row_idx])]
        starts, lengths = find_runs(passage_ids[row_idx])
        has_earlier_doc = doc_ids[row_idx] > np.repeat(
            np.minimum.reduceat(doc_ids[row_idx], starts), lengths
        )
        is_duplicate[row_idx, window_lead], is_earliest[row_idx, window_lead] = (
            has_earlier_doc,
            ~has_earlier_doc,
        )
    return is_duplicate, is_earliest


class _SortedSuffixes:
    """Sorted word sequences, read in one direction, with a longest common prefix (LCP) array."""

    def __init__(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        offsets = np.arange(lengths.max() + 1)
        sequences = hashes.take(starts[:, None] + step * offsets, mode="clip")
        sequences[offsets >= lengths[:, None]] = 0
        order = np.argsort(
            sequences.view(f"S{sequences.itemsize * len(offsets)}").ravel()
        )
        mismatches = np.diff(sequences[order], axis=0) != 0
        mismatches[:, -1] = True
        self._common = np.append(0, mismatches.argmax(axis=1))
        self._ranks = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per sequence, based on its first ``length`` words."""
        return np.cumsum(self._common < length)[self._ranks]


def _build_match_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: pa.Array,
    window_keys: pa.Array | np.ndarray,
) -> pa.RecordBatch:
    keys = {name: batch[name].take(row_idx) for name in DOCUMENT_KEY}
    span_columns = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch(
        {**keys, **span_columns, "anchor": anchors, "window": window_keys}
    )
