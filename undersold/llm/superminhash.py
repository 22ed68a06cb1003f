"""Shingle sets and SuperMinHash signatures (Ertl, 2017), vectorized over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from undersold.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from undersold.llm.words import TokenizedTexts

_EMPTY = np.uint64(2**64 - 1)
_RANK_BITS = 16


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text, concatenated into a flat array."""

    shingles: np.ndarray
    sizes: np.ndarray

    def digests(self) -> np.ndarray:
        """Return a fingerprint for each set, made up of two 64-bit hash sums."""
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        for seed, row in enumerate(sums, 1):
            np.add.at(row, parent_indices(self.sizes), mix64(self.shingles, seed))
        return np.ascontiguousarray(sums.T)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's set of ``shingle_size``-word shingles, lowercasing ASCII letters.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words = TokenizedTexts(texts, lower=True)
    sizes = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    # Zero-pad each text so that short texts still fill one window.
    text_starts = words.firsts + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    shingles = window_hashes(padded, shingle_size)[concat_ranges(text_starts, sizes)]
    for text_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    text_idx = parent_indices(sizes)
    is_distinct = changes(text_idx, shingles)
    return ShingleSets(
        shingles[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(texts))
    )


def compute_signatures(shingle_sets: ShingleSets, signature_length: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``signature_length`` values for each set.

    Two signatures match in a given slot with probability equal to the sets' Jaccard similarity.

    Each shingle visits the slots in its own permutation and generates a candidate value between
    ``j`` and ``j + 1`` for the slot of rank ``j``. One shingle is therefore unlikely to supply the
    minimum of many slots, which gives lower variance than independent hashes. Values increase with
    rank, so a set can stop early once all its slots are filled. Each permutation uses a fixed
    stride modulo a prime number of slots, so no per-shingle permutation table is needed.
    """
    num_slots = _next_prime(signature_length)
    signatures = np.full((len(shingle_sets.sizes), num_slots), _EMPTY)
    shingles, sizes, active_sets = (
        shingle_sets.shingles,
        shingle_sets.sizes,
        np.arange(len(shingle_sets.sizes)),
    )
    row_offsets = parent_indices(sizes) * num_slots
    random_bits = mix64(shingles)
    slots = ((random_bits >> 32) * num_slots >> 32).view(np.int64)
    strides = ((random_bits & 0xFFFFFFFF) * (num_slots - 1) >> 32).view(np.int64) + 1
    for rank in range(num_slots):
        candidates = mix64(shingles, rank + 3) >> _RANK_BITS | np.uint64(
            rank << 64 - _RANK_BITS
        )
        np.minimum.at(signatures.ravel(), row_offsets + slots, candidates)
        is_active = (signatures[active_sets].max(axis=1) == _EMPTY) & (sizes > 0)
        if not is_active.any():
            break
        if not is_active.all():
            shingle_mask = np.repeat(is_active, sizes)
            shingles, row_offsets, slots, strides = (
                column[shingle_mask]
                for column in (shingles, row_offsets, slots, strides)
            )
            sizes = sizes[is_active]
            active_sets = active_sets[is_active]
        slots += strides
        slots -= num_slots * (slots >= num_slots)
    # Permute the slots so that no stride aligns with the LSH bands.
    return signatures[
        :, np.argsort(mix64(np.arange(num_slots, dtype=np.uint64)))[:signature_length]
    ]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its own salt."""
    slot_hashes = mix64(
        signatures + mix64(np.arange(signatures.shape[1], dtype=np.uint64))
    )
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )


def _next_prime(number: int) -> int:
    while number < 2 or any(
        number % divisor == 0 for divisor in range(2, int(number**0.5) + 1)
    ):
        number += 1
    return number
