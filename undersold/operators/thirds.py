"""The task-local step of ``find_near_duplicate_pairs``: split buckets by shared text segments."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from os.path import commonprefix

import pyarrow as pa

from undersold.session import register_module_by_value

register_module_by_value(__name__)

MAX_EDITS = 2
# A tile's members start with its anchors, unless ``is_crowd`` marks an oversized bucket.
TILE_SCHEMA = "anchors array<string>, members array<string>, is_crowd boolean"

_TEXTS_PER_TILE = 256
_BATCH_CHARACTERS = 1024 * 1024

# Pairs of (unmatched remainder, original text).
Entries = set[tuple[str, str]]


def tile_buckets(
    batches: Iterator[pa.RecordBatch], bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Split each row's ``entries`` into small tiles that together cover all near-duplicate pairs."""
    tiles, buffered_chars = [], 0
    for bucket in (bucket for batch in batches for bucket in batch["entries"]):
        anchors, non_anchors = set(), set()
        for rest, text, is_anchor in zip(
            *(field.to_pylist() for field in bucket.values.flatten())
        ):
            (anchors if is_anchor else non_anchors).add((rest, text))
        for tile in (
            _generate_tiles(anchors, non_anchors, bucket_size) if anchors else ()
        ):
            tiles.append(tile)
            buffered_chars += sum(map(len, tile["members"]))
            if buffered_chars > _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(tiles)
                tiles, buffered_chars = [], 0
    if tiles:
        yield pa.RecordBatch.from_pylist(tiles)


def _generate_tiles(
    anchors: Entries, non_anchors: Entries, bucket_size: int
) -> Iterator[dict]:
    is_oversized = len(anchors) + len(non_anchors) > bucket_size
    if is_oversized:
        anchors, non_anchors, anchor_length = _strip_common_affixes(
            anchors, non_anchors
        )
        if anchor_length > MAX_EDITS:
            for sub_bucket in _split(anchors, non_anchors, anchor_length):
                yield from _generate_tiles(*sub_bucket, bucket_size)
            return
    anchor_texts = [text for _, text in anchors]
    members = anchor_texts + [text for _, text in non_anchors]
    tile_size = _TEXTS_PER_TILE if is_oversized else len(members)
    for i, j in product(
        range(0, len(anchor_texts), tile_size), range(0, len(members), tile_size)
    ):
        yield {
            "anchors": anchor_texts[i : i + tile_size],
            "members": members[j : j + tile_size],
            "is_crowd": is_oversized,
        }


def _strip_common_affixes(
    anchors: Entries, non_anchors: Entries
) -> tuple[Entries, Entries, int]:
    """Strip the common prefix and suffix, returning both sets and the new anchor length."""
    remainders = [rest for entries in (anchors, non_anchors) for rest, _ in entries]
    anchor_length = len(remainders[0])
    prefix_len = len(commonprefix(remainders))
    suffix_len = min(
        len(commonprefix([rest[::-1] for rest in remainders])),
        anchor_length - prefix_len,
    )
    if prefix_len or suffix_len:
        anchors, non_anchors = (
            {
                (rest[prefix_len : len(rest) - suffix_len], text)
                for rest, text in entries
            }
            for entries in (anchors, non_anchors)
        )
    return anchors, non_anchors, anchor_length - prefix_len - suffix_len


def _split(
    anchors: Entries, non_anchors: Entries, anchor_length: int
) -> Iterator[tuple[Entries, Entries]]:
    """Yield sub-buckets of entries sharing a segment with an anchor, with that segment removed."""
    outer_length = anchor_length // 3
    # Each segment's start, size and allowed shifts, indexed by a text's length minus the anchor's.
    for start, size, shifts in (
        (0, outer_length, ([0], [0], [0])),
        (outer_length, anchor_length - 2 * outer_length, ([-1, 0, 1], [0, 1], [1])),
        (anchor_length - outer_length, outer_length, ([0], [1], [2])),
    ):
        anchor_index, candidates = defaultdict(set), defaultdict(set)
        for rest, text in anchors:
            anchor_index[rest[start : start + size]].add(
                (rest[:start] + rest[start + size :], text)
            )
        for entries in (anchors, non_anchors):
            for rest, text in entries:
                for shift in shifts[len(rest) - anchor_length]:
                    offset = start + shift
                    if (shift or entries is non_anchors) and (
                        segment := rest[offset : offset + size]
                    ) in anchor_index:
                        candidates[segment].add(
                            (rest[:offset] + rest[offset + size :], text)
                        )
        yield from (
            (anchor_index[key], candidates[key])
            for key in anchor_index
            if len(anchor_index[key]) > 1 or key in candidates
        )
