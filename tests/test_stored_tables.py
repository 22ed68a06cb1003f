"""Tests for StoredTable: atomic writes, merges, appends and compaction."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import create_df
from undersold.sources.stored import Partitioning, StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), ["k"], fold_after=3)


def rows(spark, *pairs):
    return create_df(spark, pairs, "k int, v string")


def test_read_or_build_rebuilds_only_incomplete_table(spark, table, tmp_path):
    incomplete_dir = tmp_path / "table" / "00000001-full"
    incomplete_dir.mkdir(parents=True)
    # Simulate a partially written Parquet file.
    (incomplete_dir / "part-00000.parquet").write_bytes(b"PAR1")
    with pytest.raises(FileNotFoundError):
        table.read()

    assert table.read_or_build(lambda: rows(spark, (1, "built"))).collect() == [
        (1, "built")
    ]
    assert table.read_or_build(lambda: pytest.fail("built again")).collect() == [
        (1, "built")
    ]
    assert incomplete_dir.exists()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, (1, "kept")))
    key = col("id").cast("int").alias("k")
    value = when(col("id") < 3, "lost").otherwise(raise_error("stopped")).alias("v")
    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.range(4, numPartitions=4).select(key, value))
    assert table.read().collect() == [(1, "kept")]


def test_merge_upserts_deletes_and_compacts(spark, table):
    table.merge(rows(spark, (1, "a"), (2, "a"), (3, "a")))
    snapshot_df = table.read()
    table.merge(
        rows(spark, (2, None), (4, "b")), deletions=rows(spark, (3, None), (9, None))
    )
    table.merge(rows(spark, (3, "c")), deletions=rows(spark, (4, None)))
    assert sorted(table.read().collect()) == [(1, "a"), (2, None), (3, "c")]

    table.merge(rows(spark, (5, "d")))
    assert sorted(table.read().collect()) == [(1, "a"), (2, None), (3, "c"), (5, "d")]
    assert all("00000005-full" in path for path in table.read().inputFiles())
    assert sorted(snapshot_df.collect()) == [(1, "a"), (2, "a"), (3, "a")]
    assert len(table.superseded()) == 4


def test_append_is_idempotent_across_compaction(spark, table):
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.append(rows(spark, (batch_id, "x")), batch_id)
    assert sorted(row.k for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert len(table.superseded()) == 4


@pytest.mark.parametrize("kind", ["merge", "append"])
def test_small_batches_are_compacted_without_rewriting_base(spark, tmp_path, kind):
    by_parity = Partitioning(["odd"], "k long, v string, odd long")
    table = StoredTable(spark, str(tmp_path), ["k"], partitioning=by_parity)

    def make_batch(*bounds):
        df = spark.range(*bounds, numPartitions=1)
        return df.selectExpr(
            "id AS k", f"md5(string(id + {bounds[0]})) AS v", "id % 2 AS odd"
        )

    table.replace(make_batch(0, 20_000))
    for batch_id in range(31):
        if kind == "merge":
            table.merge(
                make_batch(batch_id + 1, batch_id + 2),
                make_batch(batch_id, batch_id + 1),
            )
        else:
            table.append(make_batch(-batch_id - 1, -batch_id), batch_id)

    version_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert "00000001-full" in version_dirs and len(version_dirs) == 3
    odd_keys = sorted(row.k for row in table.read(col("odd") != 0).collect())
    assert odd_keys == list(range(31 if kind == "merge" else -31, 20_000, 2))
