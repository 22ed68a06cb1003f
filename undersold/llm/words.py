"""Vectorized word tokenization and hashing for text batches, without a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from undersold.llm.arrays import (
    binary_array,
    binary_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
)
from undersold.llm.batches import BLOCK_BYTES, text_sizes

# Lookup tables of word bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. Null texts have no words.

    Attributes:
        data: Concatenated text bytes, with a space after each text. ASCII letters are lowercased
            if ``lower`` is set.
        text_offsets: Start offset of each text in ``data``.
        starts, ends: Start and end offsets of each word in ``data``.
        firsts, counts: Index of each text's first word, and its word count.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NON_SPACE, lower: bool = False
    ) -> None:
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, self.text_offsets = binary_buffers(delimited)
        # Pad so that an 8-byte read at the start of any word stays in bounds.
        padded = data.tobytes() + b" " * 8
        self.data = np.frombuffer(padded.lower() if lower else padded, np.uint8)
        self._inside = np.frombuffer(padded.translate(word_byte_table), bool)
        word_bounds = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        text_bounds = np.searchsorted(self.starts, self.text_offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word by summing the hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        masks = _LEADING_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        salted_chunks = (uint64_view[self.starts[word_idx] + offsets] & masks) + mix64(
            offsets.view(np.uint64)
        )
        np.add.at(hashes, word_idx, mix64(salted_chunks))
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(window_counts), concat_ranges(self.firsts, window_counts)

    def passages(self, start_idx: np.ndarray, end_idx: np.ndarray) -> pa.Array:
        """Return the bytes covered by each half-open word range ``[start_idx, end_idx)``."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[start_idx].tolist(), self.ends[end_idx - 1].tolist()
        )
        return pa.array([data[start:end] for start, end in byte_ranges], pa.binary())


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    @arrow_udf(LongType())
    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for chunk in chunk_by_size(text_sizes(texts), BLOCK_BYTES):
            counts[chunk] = TokenizedTexts(texts[chunk]).counts
        return pa.array(counts)

    return count_words(text)
