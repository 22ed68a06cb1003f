"""Versioned Parquet tables that persist between job runs.

Every write goes to a new numbered subdirectory of the table, and is committed once Spark has
written its ``_SUCCESS`` marker. An interrupted job therefore leaves the table unchanged, and
nothing is ever overwritten or deleted. A table supports one writer at a time. A plain Parquet
file, or a fully written Parquet directory, at the table's path is read as is.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from undersold.operators.frames import latest_per_key

# Enough for a few million rows. A large table needs one bucket per few hundred megabytes.
DEFAULT_BUCKETS = 8

_COMMIT_FOLDER_PATTERN = re.compile(
    r"(\d{8})-(full|append|merge)(?:-(\d+))?(?:-since-(\d+))?"
)
_VERSION = "_version"
_DELETED = "_deleted"


class Partitioning(NamedTuple):
    """A table's partition columns, and its schema with the partition columns last."""

    columns: Sequence[str]
    schema: str


class _Commit(NamedTuple):
    """Commit metadata. ``since`` is the oldest version compacted into it, or its own version."""

    version: int
    kind: str
    batch_id: int
    since: int
    path: str


class StoredTable:
    """A Parquet table with atomic replace, append and merge operations.

    Merges are merge-on-read: only the changed rows are written, so the cost scales with the size
    of the change. A table supports either appends or merges, not both.

    Args:
        spark: The Spark session.
        path: The table directory, on any file system that Spark can write to.
        keys: The non-null primary key columns. Required only for merges, in which case they
            must include or determine the partition columns.
        fold_after: The maximum number of commits a read may combine before the small ones are
            compacted. The full snapshot is rewritten only once they reach half its size.
        partitioning: Enables partition pruning in ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        fold_after: int = 30,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.keys = list(keys)
        self.fold_after = fold_after
        self.partitioning = partitioning
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((commit.version for commit in self._current_writes()), default=0)

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._current_writes())

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by a predicate on partition columns.

        Later writes don't change the returned DataFrame.
        """
        commits = self._current_writes()
        if not commits:
            raise FileNotFoundError(f"No completely written table at {self.path}")
        merge_commits = [c for c in commits if c.kind == "merge"]
        base = self._scan([c for c in commits if c.kind != "merge"], partition_filter)
        if not merge_commits:
            return base
        changes = self._scan(merge_commits, partition_filter)
        unchanged = base.join(changes, self.keys, "left_anti").select(*base.columns)
        if len(merge_commits) > 1:
            changes = latest_per_key(changes, self.keys, [_VERSION])
        return unchanged.unionByName(
            changes.filter(~col(_DELETED)).select(*base.columns)
        )

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, even if stale; call ``build`` only if nothing has been committed."""
        if not self.exists():
            self.replace(build())
        return self.read()

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, "full")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless it or a later batch has already been committed."""
        if all(commit.batch_id < batch_id for commit in self._current_writes()):
            self._write(df, f"append-{batch_id}")
            self._fold_if_due()

    def merge(self, df: DataFrame, deletions: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, and delete the other keys listed in ``deletions``."""
        if not self.keys:
            raise ValueError(f"The table at {self.path} needs keys to be merged into")
        if not self.exists():
            self.replace(df)
            return
        changes = df.withColumn(_DELETED, lit(False))
        if deletions is not None:
            key_columns = [
                *self.keys,
                *(self.partitioning.columns if self.partitioning else ()),
            ]
            tombstones = deletions.select(
                *dict.fromkeys(key_columns), lit(True).alias(_DELETED)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes.withColumn(_VERSION, lit(self._next_version())), "merge")
        self._fold_if_due()

    def superseded(self) -> list[str]:
        """Return the obsolete commit directories that a retention policy can expire."""
        active_versions = {commit.version for commit in self._current_writes()}
        older = (
            c
            for c in self._started_writes()
            if c.version < max(active_versions, default=0)
        )
        return [
            commit.path for commit in older if commit.version not in active_versions
        ]

    def _fold_if_due(self) -> None:
        """Compact the newest commits if due, stopping at one over twice their combined size."""
        commits = self._current_writes()
        if len(commits) <= self.fold_after:
            return
        to_compact, total_size = [], 0
        for commit in commits:
            commit_size = self._files.getContentSummary(
                self._hadoop_path(commit.path)
            ).getLength()
            if len(to_compact) > 1 and commit_size > 2 * total_size:
                break
            to_compact.append(commit)
            total_size += commit_size

        newest, oldest = to_compact[0], to_compact[-1]
        batch_suffix = f"-{newest.batch_id}" if newest.kind == "append" else ""
        if oldest == commits[-1]:
            self._write(self.read(), f"full{batch_suffix}")
            return
        df = self._scan(to_compact)
        if newest.kind == "merge":
            df = latest_per_key(df, self.keys, [_VERSION])
        self._write(df, f"{newest.kind}{batch_suffix}-since-{oldest.since}")

    def _scan(
        self, commits: list[_Commit], partition_filter: Column | None = None
    ) -> DataFrame:
        paths = [commit.path for commit in commits]
        if self.partitioning is None:
            return self.spark.read.parquet(*paths)
        metadata_ddl = (
            f", {_DELETED} boolean, {_VERSION} int"
            if commits[0].kind == "merge"
            else ""
        )
        reader = self.spark.read.schema(self.partitioning.schema + metadata_ddl)
        df = reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return df if partition_filter is None else df.filter(partition_filter)

    def _write(self, df: DataFrame, label: str) -> None:
        writer = df.write
        if self.partitioning:
            columns = self.partitioning.columns
            writer = df.hint("rebalance", *columns).write.partitionBy(*columns)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{self._next_version():08d}-{label}")

    def _next_version(self) -> int:
        return max((commit.version for commit in self._started_writes()), default=0) + 1

    def _started_writes(self) -> list[_Commit]:
        """List all commits, including incomplete ones, oldest first."""
        table_dir = self._hadoop_path(self.path)
        if not self._files.exists(table_dir):
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._files.listStatus(table_dir)
        )
        return [
            _Commit(
                int(m[1]),
                m[2],
                int(m[3] or -1),
                int(m[4] or m[1]),
                f"{self.path}/{m[0]}",
            )
            for m in filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, names))
        ]

    def _current_writes(self) -> list[_Commit]:
        """List completed, non-superseded commits back to the last full snapshot, newest first."""
        active = []
        for commit in reversed(
            [_Commit(0, "full", -1, 0, self.path), *self._started_writes()]
        ):
            if (not active or commit.version < active[-1].since) and self._is_complete(
                commit.path
            ):
                active.append(commit)
                if commit.kind == "full":
                    break
        return active

    def _is_complete(self, path: str) -> bool:
        is_file = self._files.isFile(self._hadoop_path(path))
        return is_file or self._files.exists(self._hadoop_path(path, "_SUCCESS"))


def get_or_init_bucket_count(
    spark: SparkSession, base_dir: str, num_buckets: int
) -> int:
    """Return the bucket count of the tables in ``base_dir``. The first call sets it permanently."""
    if num_buckets < 1:
        raise ValueError("There must be at least one bucket")
    layout = StoredTable(spark, f"{base_dir}/layout")
    if layout.exists():
        return layout.read().first().buckets
    layout.replace(
        spark.range(1, numPartitions=1).select(lit(num_buckets).alias("buckets"))
    )
    return num_buckets


def bucket_of(key: Column | str, num_buckets: int) -> Column:
    """Compute a row's ``bucket`` by hashing the ``key`` column."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int").alias("bucket")


def build_bucket_filter(df: DataFrame) -> Column:
    """Build a predicate matching the buckets in ``df``. Collects at most one row per bucket."""
    return col("bucket").isin(
        [row.bucket for row in df.select("bucket").distinct().collect()]
    )
