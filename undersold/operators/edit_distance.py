"""An exact self-join on edit distance (up to two edits) that avoids all-pairs block comparison.

Split the shorter text of a pair into three segments. Two edits leave one segment intact, at an
offset in the other text that is known to within one character, so texts are bucketed by segment.
A frequent segment, such as a large town's name, produces an oversized bucket. Removing the shared
segment from both texts leaves them within two edits, so oversized buckets are split recursively
until each is small or its texts are nearly identical.

Each split multiplies the entries about fourfold, so texts are shuffled by block and length only
and buckets are split within a task. Only buckets too large for one task are split across tasks.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    octet_length,
    overlay,
    pmod,
    reverse,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from undersold.operators.joins import Dimension
from undersold.operators.thirds import MAX_EDITS, TILE_SCHEMA, tile_buckets
from undersold.session import SINGLE_TASK_ROWS, get_setting, stage

# Maximum bytes of text that one bucket may load into a task.
_BUCKET_BYTES = 16 * 1024 * 1024
_ENTRIES_PER_TASK = 250_000

# Each probe is (intact segment, shift). The shift applies only to the middle segment.
_HEAD, _MIDDLE, _TAIL = range(3)
_SEGMENT_PROBES = ((_HEAD, 0), (_MIDDLE, -1), (_MIDDLE, 0), (_MIDDLE, 1), (_TAIL, 0))


def find_near_duplicate_pairs(
    df: DataFrame,
    block: Sequence[str],
    text: str,
    varying_part: Column | None = None,
    bucket_size: int = 32,
) -> DataFrame:
    """Find all pairs of distinct texts in the same block within ``MAX_EDITS`` of each other.

    Args:
        df: The input texts. Duplicates are ignored.
        block: The blocking key columns, on which both rows of a pair must match.
        text: The column to compare.
        varying_part: The text without a prefix that its whole block shares, to save work.
        bucket_size: The maximum number of texts in a bucket before it is split. Affects
            performance but not the result.

    Returns:
        ``text_a``, ``text_b`` and their Levenshtein ``distance``, with ``text_a < text_b``.
    """
    remainder = col(text) if varying_part is None else varying_part
    texts = df.filter(col(text).isNotNull()).select(
        struct(*block).alias("block"), col(text).alias("text"), remainder.alias("rest")
    )
    texts = stage(texts.distinct(), "texts")
    # An entry represents a text that is ``excess`` characters longer than its match. That match
    # must be an anchor: the text that defines the three segments.
    entries = (
        texts.withColumn("excess", explode(lit(list(range(MAX_EDITS + 1)))))
        .filter(_anchor_length() >= 0)
        .withColumn("bucket", xxhash64("block", _anchor_length()))
        .withColumn("is_anchor", col("excess") == 0)
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, texts.count() * (MAX_EDITS + 1) // _ENTRIES_PER_TASK
    )
    buckets = (
        _split_oversized_buckets(entries)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket", "block", _anchor_length())
        .agg(collect_list(struct("rest", "text", "is_anchor")).alias("entries"))
        .filter(F.size("entries") > 1)
        .select("entries")
    )
    tiles = buckets.mapInArrow(
        partial(tile_buckets, bucket_size=bucket_size), TILE_SCHEMA
    )
    return _compare_tiles(tiles, num_partitions)


def _anchor_length() -> Column:
    return length("rest") - col("excess")


def _split_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Split oversized buckets until each fits in one task."""
    max_task_rows = get_setting(entries.sparkSession, SINGLE_TASK_ROWS)
    load_factor = greatest(
        count("*") / max_task_rows, F.sum(octet_length("text")) / _BUCKET_BYTES
    )
    num_parts, completed_dfs = col("parts"), []
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            ceil(load_factor).alias("parts"), bool_or("is_anchor").alias("can_pair")
        )
        oversized = Dimension.computed(bucket_stats.filter(num_parts > 1), ["bucket"])
        if not oversized.size_bytes:
            return reduce(DataFrame.unionByName, completed_dfs, entries)
        with_stats = oversized.join(entries)
        pending = with_stats.filter("can_pair")
        can_split = _anchor_length() > MAX_EDITS
        completed_dfs.append(
            with_stats.filter(num_parts.isNull()).select(*entries.columns)
        )
        completed_dfs.append(
            _expand_bucket_pairs(pending.filter(~can_split)).select(*entries.columns)
        )
        pending = pending.filter(can_split).select(*entries.columns)
        entries = stage(_split(_strip_common_affixes(pending)).distinct(), "entries")


def _expand_bucket_pairs(entries: DataFrame) -> DataFrame:
    """Hash-partition an unsplittable bucket into ``parts`` and emit a bucket per pair of parts."""
    own_part = pmod(xxhash64("text"), "parts")
    other_part = col("other")
    replicated = entries.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    bucket = xxhash64(
        "bucket", least(own_part, other_part), greatest(own_part, other_part)
    )
    return replicated.filter(own_part != other_part).withColumn("bucket", bucket)


def _split(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per applicable probe, removing the probed segment."""
    probes = array(
        *(
            struct(lit(t).alias("third"), lit(s).alias("shift"))
            for t, s in _SEGMENT_PROBES
        )
    )
    segment = col("third")
    shift = col("shift")
    excess = col("excess")
    outer_length = floor(col("length") / 3).cast("int")
    size = when(segment == _MIDDLE, col("length") - 2 * outer_length).otherwise(
        outer_length
    )
    start = 1 + (
        when(segment == _HEAD, 0)
        .when(segment == _MIDDLE, outer_length + shift)
        .otherwise(col("length") + excess - outer_length)
    )
    return (
        entries.withColumn("length", _anchor_length())
        .filter(col("length") >= 0)
        .select("*", inline(probes))
        .filter((segment == _HEAD) | (outer_length > 0))
        .filter((segment != _MIDDLE) | (F.abs(excess - shift) <= 1))
        .withColumns(
            {
                "bucket": xxhash64("bucket", segment, substr("rest", start, size)),
                "rest": overlay("rest", lit(""), start, size),
                "is_anchor": col("is_anchor") & (shift == 0),
            }
        )
        .select(*entries.columns)
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances.

    Otherwise a bucket whose texts differ in only one place would double at every split.
    """
    remainder = col("rest")
    reversed_remainder = reverse("rest")
    min_length = F.min(_anchor_length())
    prefix_len = least(
        _common_prefix_length(F.min(remainder), F.max(remainder)), min_length
    )
    suffix_len = least(
        _common_prefix_length(F.min(reversed_remainder), F.max(reversed_remainder)),
        min_length - prefix_len,
    )
    affix_lengths = entries.groupBy("bucket").agg(
        prefix_len.alias("head"), suffix_len.alias("tail")
    )
    middle = substr(
        remainder, col("head") + 1, length(remainder) - col("head") - col("tail")
    )
    trimmed = (
        Dimension.computed(affix_lengths, ["bucket"])
        .join(entries)
        .withColumn("rest", middle)
    )
    return trimmed.select(*entries.columns)


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _compare_tiles(tiles: DataFrame, num_partitions: int) -> DataFrame:
    """Compare each tile's anchors with its members and return the pairs within ``MAX_EDITS``.

    Most tiles are filtered to their matches before the shuffle. Tiles from oversized, unsplittable
    buckets, in which nearly all texts match, are repartitioned first.
    """

    def distance(a: Column, b: Column) -> Column:
        return when(a != b, levenshtein(least(a, b), greatest(a, b), MAX_EDITS))

    def find_matches(anchor: Column, index: Column) -> Column:
        candidates = F.slice("members", index + 2, F.size("members"))
        matches = F.filter(candidates, lambda member: distance(anchor, member) > 0)
        return struct(array(anchor).alias("anchors"), matches.alias("members"))

    full_tile = array(struct("anchors", "members"))
    prefiltered = when(col("is_crowd"), full_tile).otherwise(
        transform("anchors", find_matches)
    )
    anchor, member = col("anchor"), col("member")
    return (
        tiles.select(inline(prefiltered))
        .filter(F.size("members") > 0)
        .repartition(num_partitions, "anchors", "members")
        .withColumn("anchor", explode("anchors"))
        .withColumn("member", explode("members"))
        .select(
            least(anchor, member), greatest(anchor, member), distance(anchor, member)
        )
        .toDF("text_a", "text_b", "distance")
        .filter(col("distance") > 0)
        .distinct()
    )
