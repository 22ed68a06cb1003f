"""Encode a corpus as batches of token codes, and count and look up their n-grams by shard.

A row per token would make a shuffle several times the size of the text. Instead, each batch of
half a million tokens emits each distinct n-gram once, packed into one row per shard, and receives
its lookup results in the same format. Frequent words have short codes. N-grams are sharded by a
hash of all their words, so no word or phrase is a hot key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, monotonically_increasing_id

from undersold.llm.arrays import (
    chain_hashes,
    argsort_hashes,
    mix64,
    lengths_to_offsets,
    encode_varints,
    concat_ranges,
    find_runs,
    decode_varints,
)
from undersold.llm.batches import iter_text_blocks
from undersold.llm.words import TokenizedTexts

# Boundary markers for the start and end of a text. Each value is both a hash and a code.
BEGIN, END = 0, 1
# Set in every word hash. The hash doubles as the word's code, unless the word is frequent.
_WORD_BIT = 1 << 62
_BATCHES_SCHEMA = "doc_ids array<long>, lengths array<long>, codes binary"
_LOOKUP_RESULTS_SCHEMA = "batch long, shard long, payload binary"
_PACKETS_SCHEMA = f"{_LOOKUP_RESULTS_SCHEMA}, size long"


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. Larger values reduce shuffle volume; none affects the results."""

    batch_bytes: int = 3 << 20
    shard_ngrams: int = 1 << 19
    short_codes: int = 1 << 19

    def shards(self, num_ngrams: int) -> int:
        """Return the number of shards needed for ``num_ngrams`` n-grams."""
        return max(ceil(num_ngrams / self.shard_ngrams), 1)


def word_columns(order: int) -> list[str]:
    """Return the names of the columns that hold an n-gram's word codes."""
    return [f"word_{position}" for position in range(1, order + 1)]


def count_tokens(texts: DataFrame, limits: TaskLimits) -> DataFrame:
    """Return the ``count`` of each token ``hash``, including the boundary markers."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, limits.batch_bytes):
            hashes, counts = np.unique(_token_hashes(block)[0], return_counts=True)
            yield pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "hash long, count long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def frequent_hashes(counts: DataFrame, limits: TaskLimits) -> np.ndarray:
    """Return hashes indexed by short code: the markers, then at most ``short_codes`` words."""
    words = counts.where(col("hash") >= _WORD_BIT)
    frequency_bucket = floor(4 * log2("count"))
    histogram = sorted(
        words.groupBy(frequency_bucket).agg(count("*")).collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in histogram]) <= limits.short_codes
    top_buckets = [bucket for (bucket, _), fits in zip(histogram, within_limit) if fits]
    table = words.where(frequency_bucket.isin(top_buckets)).toArrow()
    table = table.sort_by([("count", "descending"), ("hash", "ascending")])
    return np.append([BEGIN, END], table["hash"].to_numpy()).astype(np.int64)


def encode_tokens(counts: DataFrame, codebook: Broadcast) -> DataFrame:
    """Convert the result of ``count_tokens`` to ``word_1`` and ``count`` columns."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(codebook.value)
        for batch in batches:
            codes = _encode_hashes(batch["hash"].to_numpy(), index)
            yield pa.record_batch({"word_1": codes, "count": batch["count"]})

    return counts.mapInArrow(encode_partition, "word_1 long, count long")


def encode_batches(
    texts: DataFrame, codebook: Broadcast, limits: TaskLimits
) -> DataFrame:
    """Return one row per ``batch`` of whole texts. Materialize before use for stable batch ids."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(codebook.value)
        for block in iter_text_blocks(batches, limits.batch_bytes):
            hashes, lengths = _token_hashes(block)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "lengths": pa.array([lengths]),
                    "codes": encode_varints(
                        _encode_hashes(hashes, index), np.array([len(hashes)])
                    ),
                }
            )

    batches = texts.select("doc_id", "text").mapInArrow(
        encode_partition, _BATCHES_SCHEMA
    )
    return batches.withColumn("batch", monotonically_increasing_id())


def count_ngrams(
    texts: DataFrame,
    codebook: Broadcast,
    order: int,
    num_shards: int,
    limits: TaskLimits,
) -> DataFrame:
    """Return the words and ``count`` of every n-gram within a text, for an order above 1."""
    names = [*word_columns(order), "count"]

    # Encode and count in one step, since each step of a task needs its own Python worker.
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(codebook.value)
        for block in iter_text_blocks(batches, limits.batch_bytes):
            words = extract_ngrams(
                _encode_hashes(_token_hashes(block)[0], index).view(np.uint64), order
            )
            distinct = DistinctNgrams(words)
            in_text = np.logical_and.reduce(
                [word[distinct.first] != END for word in words[:-1]]
            )
            columns = [
                *(word[distinct.first[in_text]] for word in words),
                distinct.counts[in_text],
            ]
            yield _encode_packets(0, columns, distinct.keys[in_text], num_shards)

    def merge_counts(packets: pa.Table) -> pa.Table:
        *words, counts = _decode_packets(packets, order + 1)
        distinct = DistinctNgrams(words)
        columns = [*(word[distinct.first] for word in words), distinct.sums(counts)]
        return pa.table([column.view(np.int64) for column in columns], names)

    packets = texts.select("text").mapInArrow(count_partition, _PACKETS_SCHEMA)
    return packets.groupBy("shard").applyInArrow(
        merge_counts, ", ".join(f"{n} long" for n in names)
    )


def look_up_ngrams(
    batches: DataFrame,
    table: DataFrame,
    order: int,
    num_shards: int,
    limits: TaskLimits,
) -> DataFrame:
    """Look up each batch's distinct n-grams in a table of ``order`` words and 64-bit values.

    Unpack the result with ``decode_lookup_results``. Missing n-grams get zero for all values.
    """
    num_columns = len(table.columns)

    def build_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, codes in _iter_decoded_batches(record_batches):
            words = extract_ngrams(codes, order)
            distinct = DistinctNgrams(words)
            yield _encode_packets(
                batch_id,
                [word[distinct.first] for word in words],
                distinct.keys,
                num_shards,
            )

    def shard_entries(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(record_batches, limits.shard_ngrams // 2):
            columns = [column.to_numpy().view(np.uint64) for column in chunk.columns]
            distinct = DistinctNgrams(columns[:order])
            yield _encode_packets(
                0,
                [column[distinct.first] for column in columns],
                distinct.keys,
                num_shards,
            )

    def look_up_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        columns = _decode_packets(entries, num_columns)
        query_words = _decode_packets(requests, order)
        distinct = DistinctNgrams(columns[:order])
        match_indices = pd.Index(distinct.keys).get_indexer(_fingerprints(query_words))
        values = np.column_stack([column[distinct.first] for column in columns[order:]])
        values = np.pad(values, [(0, 1), (0, 0)])[match_indices]
        payload = encode_varints(
            values.ravel(), requests["size"].to_numpy() * (num_columns - order)
        )
        return requests.select(["batch", "shard"]).append_column("payload", payload)

    requests = batches.select("batch", "codes").mapInArrow(
        build_requests, _PACKETS_SCHEMA
    )
    entries = table.mapInArrow(shard_entries, _PACKETS_SCHEMA)
    cogrouped = requests.groupBy("shard").cogroup(entries.groupBy("shard"))
    return cogrouped.applyInArrow(look_up_shard, _LOOKUP_RESULTS_SCHEMA)


def decode_lookup_results(
    results: pa.Table, codes: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return one array per value column, for the n-gram ending at each token of a batch."""
    distinct = DistinctNgrams(extract_ngrams(codes, order))
    values = decode_varints(results.sort_by("shard")["payload"]).reshape(
        len(distinct.keys), -1
    )
    inverse = distinct.numbers()
    return [column[inverse] for column in values.T]


def extract_ngrams(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the words of the n-gram ending at each token, left-padding the input with ``END``."""
    padded = np.append(np.full(order - 1, END, np.uint64), codes)
    return [padded[offset : offset + len(codes)] for offset in range(order)]


class DistinctNgrams:
    """Deduplicated n-grams, sorted by fingerprint and therefore by shard.

    Attributes:
        keys, first, counts: Each n-gram's fingerprint, representative row index and row count.
    """

    def __init__(self, words: Sequence[np.ndarray]) -> None:
        keys = _fingerprints(words)
        self._order = argsort_hashes(keys)
        keys = keys[self._order]
        self._starts, counts = find_runs(keys)
        self.keys, self.first = keys[self._starts], self._order[self._starts]
        self.counts = counts.view(np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row values for each distinct n-gram."""
        return np.add.reduceat(values[self._order], self._starts)

    def numbers(self) -> np.ndarray:
        """Return the inverse indices that map each input row to its distinct n-gram."""
        inverse = np.empty_like(self._order)
        inverse[self._order] = np.repeat(
            np.arange(len(self.keys)), self.counts.view(np.int64)
        )
        return inverse


def _token_hashes(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased token hashes and per-text counts, both including boundary markers."""
    hashes, lengths = [], []
    for chunk in iter_text_blocks([block]):
        words = TokenizedTexts(chunk["text"], lower=True)
        offsets = lengths_to_offsets(words.counts + 2)
        tokens = np.full(offsets[-1], END)
        tokens[offsets[:-1]] = BEGIN
        tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = (
            words.hashes() >> 2 | _WORD_BIT
        )
        hashes.append(tokens)
        lengths.append(words.counts + 2)
    return np.concatenate(hashes), np.concatenate(lengths)


def _encode_hashes(hashes: np.ndarray, codebook: pd.Index) -> np.ndarray:
    short_codes = codebook.get_indexer(hashes)
    return np.where(short_codes >= 0, short_codes, hashes)


def _fingerprints(words: Sequence[np.ndarray]) -> np.ndarray:
    keys = mix64(words[0])
    for word in words[1:]:
        keys = mix64(chain_hashes(keys, word))
    return keys


def _iter_decoded_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for record_batch in record_batches:
        for row, batch_id in enumerate(record_batch["batch"].to_pylist()):
            yield batch_id, decode_varints(record_batch["codes"][row : row + 1])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_packets(
    batch_id: int,
    columns: Sequence[np.ndarray],
    sorted_keys: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    shard_ids = ((sorted_keys >> 32) * num_shards >> 32).view(np.int64)
    starts, sizes = find_runs(shard_ids)
    payload = encode_varints(np.column_stack(columns).ravel(), sizes * len(columns))
    key_columns = {"batch": np.full(len(starts), batch_id), "shard": shard_ids[starts]}
    return pa.record_batch({**key_columns, "payload": payload, "size": sizes})


def _decode_packets(packets: pa.Table, num_columns: int) -> np.ndarray:
    return decode_varints(packets["payload"]).reshape(-1, num_columns).T
