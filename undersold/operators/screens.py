"""Bloom filtering, to exclude rows whose key cannot match before a shuffle."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from undersold.session import MAX_BROADCAST_BYTES, materialize, get_setting

_HASH = "_screen_hash"
_BLOCK = "_screen_block"
_PASSES = "_screen_passes"
_WORD_COLUMNS = [f"_screen_word_{n}" for n in range(4)]
# Number of hash bits needed to index one bit of a 64-bit word.
_BIT_INDEX_WIDTH = 6
_BLOCK_BYTES = 128


class KeyScreen:
    """A Bloom filter, stored as a table that can be broadcast regardless of the number of keys.

    There are no false negatives, and rows with the same key pass or fail together. The false
    positive rate is about 1% with ten million keys and the default broadcast limit.
    Keys are hashed, so their data types must match on the build and probe sides.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        num_blocks = max(
            1, get_setting(hashes.sparkSession, MAX_BROADCAST_BYTES) // _BLOCK_BYTES
        )
        self._block = pmod(
            shiftright(_HASH, _BIT_INDEX_WIDTH * len(_WORD_COLUMNS)), lit(num_blocks)
        )
        words = (bit_or(mask).alias(word) for word, mask in _key_bit_masks().items())
        self._table = materialize(hashes.groupBy(self._block.alias(_BLOCK)).agg(*words))

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeyScreen":
        """Build a Bloom filter from the keys of ``df``."""
        return cls(df.select(xxhash64(*keys).alias(_HASH)), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "KeyScreen":
        """Build a Bloom filter from the duplicate keys of ``df``. Only key hashes are shuffled."""
        counts = df.groupBy(xxhash64(*keys).alias(_HASH)).count()
        return cls(counts.filter(col("count") > 1), keys)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._judged(df).filter(col(_PASSES)).drop(_PASSES)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._judged(df).filter(~col(_PASSES)).drop(_PASSES)

    def _judged(self, df: DataFrame) -> DataFrame:
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in _key_bit_masks().items()
        )
        return (
            df.withColumn(_HASH, xxhash64(*self._keys))
            .withColumn(_BLOCK, self._block)
            .join(broadcast(self._table), _BLOCK, "left")
            .withColumn(_PASSES, reduce(operator.and_, bit_checks).eqNullSafe(True))
            .drop(_HASH, _BLOCK, *_WORD_COLUMNS)
        )


def _key_bit_masks() -> dict[str, Column]:
    """Return a key's single-bit mask for each word of its block."""
    one = lit(1).cast("long")
    bit_indices = (
        shiftright(_HASH, _BIT_INDEX_WIDTH * n).bitwiseAND(63)
        for n in range(len(_WORD_COLUMNS))
    )
    return {
        word: call_function("shiftleft", one, index)
        for word, index in zip(_WORD_COLUMNS, bit_indices)
    }
