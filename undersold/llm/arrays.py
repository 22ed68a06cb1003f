"""NumPy building blocks for the work inside a task: ragged arrays, hashes and packed integers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one. Each seed gives an unrelated scrambling."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of one hashed thing followed by another."""
    chained = left * _GOLDEN_GAMMA
    chained += right
    chained ^= chained >> 29
    return chained


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Fold every ``width`` consecutive values by doubling. The combined halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes."""
    return sliding_reduce(hashes, width, chain_hashes)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The positions that sort unsigned hashes, in half the time of ``argsort``.

    Plain sorting is faster, so the positions ride in the low bits. That leaves next to nothing
    for the exact sort to do.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions within ``limit``. A larger item is a portion alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_buffers(pieces: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values laid end to end, and the offsets between them."""
    pieces = pieces.cast(pa.large_binary())
    if isinstance(pieces, pa.ChunkedArray):
        pieces = pieces.combine_chunks()
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(pieces) + 1, 8 * pieces.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def encode_varints(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Write unsigned integers as varints, into one binary value for each of ``counts``."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    at = offsets[:-1]
    while len(values):
        data[at] = values.astype(np.uint8) | 128
        longer = np.flatnonzero(values > 127)
        values, at = values[longer] >> 7, at[longer] + 1
    data[offsets[1:] - 1] &= 127
    return binary_array(data, offsets[lengths_to_offsets(counts)])


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All the integers that ``pack`` wrote into these binary values."""
    data, _ = binary_buffers(packed)
    last = np.flatnonzero(data < 128)
    widths = np.diff(last, prepend=-1)
    values = data[last].astype(np.uint64)
    longer, read = np.flatnonzero(widths > 1), 1
    while len(longer):
        values[longer] = values[longer] << 7 | data[last[longer] - read] & 127
        read += 1
        longer = longer[widths[longer] > read]
    return values
