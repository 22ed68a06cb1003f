"""Many-to-one joins that check the dimension table's size and, optionally, its key uniqueness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from undersold.operators.frames import named
from undersold.operators.screens import KeyScreen
from undersold.operators.skew import CUT_POINTS, find_skew_boundaries
from undersold.session import MAX_BROADCAST_BYTES, materialize, get_setting

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 16
_SMALL_TABLE_BYTES = 1024 * 1024
_SALT = "_salt"


class DuplicateKeyError(ValueError):
    """Raised when a table has duplicate keys, which would multiply rows in a join."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their number of ``occurrences``."""
    counts = df.groupBy(*keys).agg(count("*").alias("occurrences"))
    return counts.filter(col("occurrences") > 1)


class Dimension:
    """A table with one row per join key and an estimated size, for joining to large fact tables.

    It is broadcast if it fits within ``spark.undersold.maxBroadcastBytes``. Otherwise both
    sides are shuffled, with the fact table's hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], size_bytes: int) -> None:
        self.table = table
        self.keys = list(keys)
        self.size_bytes = size_bytes

    @classmethod
    def validated(
        cls, table: DataFrame, keys: Sequence[str], table_name: str
    ) -> "Dimension":
        """Build a dimension from an input table, raising ``DuplicateKeyError`` on duplicate keys."""
        key_stats = (
            _coalesce_if_small(table)
            .dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(
                count("*").alias("_rows"),
                F.sum(_estimate_row_bytes(table)).alias("_bytes"),
            )
        )
        duplicate_key = when(col("_rows") > 1, concat_ws(" / ", *keys))
        size_bytes, num_duplicates, example = key_stats.agg(
            F.sum("_bytes"), count(duplicate_key), F.min(duplicate_key)
        ).first()
        if num_duplicates:
            raise DuplicateKeyError(
                f"The {table_name} repeats {num_duplicates} key(s), such as '{example}'"
            )
        return cls(table, keys, size_bytes or 0)

    @classmethod
    def measured(cls, table: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Build a dimension from a table that is cheap to scan and known to have unique keys."""
        return cls(table, keys, _estimate_table_bytes(_coalesce_if_small(table)))

    @classmethod
    def computed(cls, table: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Materialize a dimension whose keys are unique by construction, such as an aggregate."""
        table = materialize(table)
        return cls(table, keys, _estimate_table_bytes(table))

    def screened(self) -> "Dimension":
        """Add a Bloom filter if this dimension is too large to broadcast.

        Use this when most fact rows have no match. Rows that the filter rejects skip the shuffle.
        """
        if self.size_bytes <= get_setting(self.table.sparkSession, MAX_BROADCAST_BYTES):
            return self
        return _BloomFilteredDimension(self.table, self.keys, self.size_bytes)

    def join(
        self, facts: DataFrame, how: str = "left", costly: bool = False
    ) -> DataFrame:
        """Join ``facts``, as the left side, on the key columns: inner, left, semi or anti.

        Skew detection rescans ``facts``, so it is materialized first if ``costly`` is set.
        """
        if self.size_bytes <= get_setting(facts.sparkSession, MAX_BROADCAST_BYTES):
            return facts.join(broadcast(self.table), self.keys, how)
        if costly:
            facts = materialize(facts)
        boundaries = find_skew_boundaries(facts, self.keys)
        if boundaries is None:
            return facts.join(self.table, self.keys, how)

        # Salting by input partition ID separates even identical rows and is stable across retries.
        max_salt = coalesce(array_size(CUT_POINTS), lit(0))
        salted = boundaries.attach(facts).withColumn(
            _SALT, spark_partition_id() % (max_salt + 1)
        )
        replicated = boundaries.attach(self.table).withColumn(
            _SALT, explode(sequence(lit(0), max_salt))
        )
        joined = salted.drop(CUT_POINTS).join(
            replicated.drop(CUT_POINTS), [*self.keys, _SALT], how
        )
        return joined.drop(_SALT)


class _BloomFilteredDimension(Dimension):
    """A dimension too large to broadcast, joined only to fact rows that pass its Bloom filter."""

    def __init__(self, table: DataFrame, keys: Sequence[str], size_bytes: int) -> None:
        super().__init__(table, keys, size_bytes)
        self._screen = KeyScreen.of(table, keys)

    def join(
        self, facts: DataFrame, how: str = "left", costly: bool = False
    ) -> DataFrame:
        if costly:
            facts = materialize(facts)
        joined = super().join(self._screen.passing(facts), how)
        if how.endswith(("inner", "semi")):
            return joined
        return joined.unionByName(self._screen.failing(facts), allowMissingColumns=True)


def _coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a table Spark estimates as small, so aggregating it takes one job and no shuffle."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return table.coalesce(1) if int(estimated_bytes) <= _SMALL_TABLE_BYTES else table


def _estimate_table_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's memory footprint in a hash table, in bytes."""
    row_bytes = lit(_BYTES_PER_FIELD * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(
                octet_length(named(field.name).cast("string")), lit(0)
            )
    return row_bytes
