"""Rechunk a task's Arrow batches so that memory usage is independent of partition size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undersold.llm.arrays import chunk_by_size, find_runs

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 20


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length, plus one so that empty and null texts have nonzero size."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rechunk rows into blocks of up to ``max_bytes`` of ``text``, or a single oversized row."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch]) if buffered else batch
        blocks = [
            rows[chunk] for chunk in chunk_by_size(text_sizes(rows["text"]), max_bytes)
        ]
        yield from blocks[:-1]
        buffered = blocks[-1:]
    yield from buffered


def iter_group_aligned_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rechunk rows sorted by ``keys`` without splitting a group. Group sizes must be bounded."""
    buffered = []
    for block in iter_text_blocks(batches):
        rows = pa.concat_batches([*buffered, block])
        last_group_start = find_runs(*(rows[key].to_numpy() for key in keys))[0][-1]
        if last_group_start:
            yield rows[:last_group_start]
        buffered = [rows[last_group_start:]]
    yield from buffered
