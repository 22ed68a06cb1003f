"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated up to ``max_epochs`` times. A document's
virtual finish time is its source's cumulative size divided by the source's weight. Sorting all
documents by that time interleaves the sources proportionally at every point, so the mix can be
truncated at any budget. An exhausted source's share is redistributed to the others.

No source has to fit in a single partition, and the number of sources is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from undersold.llm.corpus import DOCUMENT_KEY, join_document_results, key_columns
from undersold.llm.hot_keys import join_lookup
from undersold.llm.scratch import ScratchDirectory, keep
from undersold.llm.words import word_count
from undersold.operators.frames import require_columns
from undersold.operators.running import with_exclusive_prefix_sums
from undersold.session import Stage

# Maps a source's name and rank to its weight. Ranks are 0-based, in code point order, nulls last.
Weights = Callable[[Column, Column], Column]


class MixPlan(NamedTuple):
    """A plan for a training data mix.

    Attributes:
        documents: One row per input row: its ``row`` number, ``doc_id``, ``text_key``, ``source``,
            ``size``, and its source's ``source_size`` and ``target``.
        schedule: One row per document occurrence: ``row``, ``size``, 0-based ``epoch``, and
            ``position``, the number of words preceding it in the mix.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the scheduled word count across all epochs."""
        scheduled_words = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return (
            self.documents.join(scheduled_words, "row", "left")
            .fillna({"taken": 0})
            .drop("row")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return a full ``docs`` row per scheduled occurrence, with ``epoch`` and ``position``.

        These replace any existing columns with the same names. Input rows are deduplicated by
        ID, text and source.
        """
        occurrences = self.schedule.join(self.documents, "row")
        occurrences = occurrences.select(*DOCUMENT_KEY, "source", "epoch", "position")
        document = col("document")
        for name in ("epoch", "position"):
            document = document.withField(name, col(name))
        scheduled_docs = join_document_results(
            docs, occurrences, "inner", distinct=True, further_keys=["source"]
        )
        return scheduled_docs.select(document.alias("document")).select("document.*")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a function that looks up weights by source name."""

    def get_weight(source: Column, rank: Column) -> Column:
        matches = (
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return coalesce(*matches, lit(default))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return a function that assigns weights round-robin by source rank."""
    return lambda source, rank: lit(list(cycle))[(rank % len(cycle)).cast("int")]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents, budgeted at ``budget_ratio`` times the corpus word count.

    A source's target is its weighted share of the budget, capped at ``max_epochs`` times its
    size; any excess is redistributed. Sources without a positive weight are excluded. Null is
    treated as a separate source. Null and empty texts have size 0 and are never scheduled.
    Duplicate rows and rows with a null ID count as documents. Ties are broken by content, so the
    mix is deterministic for a given ``seed``. A source deviates from its target by at most about
    its longest document. Other columns are ignored, and empty input produces an empty mix.
    """
    require_columns(docs, ["doc_id", "text", "source"], "documents")
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError("The budget can't be negative, and there must be an epoch")
    with ScratchDirectory(docs.sparkSession, "mixing") as scratch:
        store = scratch.store
        # Unlike the source name, this join key is never null, and it sorts the null source last.
        source_key = struct(col("source").isNull().alias("unnamed"), "source")
        doc_sizes = docs.select(
            *key_columns(), source_key.alias("queue"), word_count("text").alias("size")
        )
        doc_sizes = store(doc_sizes.withColumn("row", monotonically_increasing_id()))
        sources = store(
            doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
        )
        budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = _allocate_budget(sources, weights, budget, max_epochs, store)

        sort_keys = ["rank", xxhash64(lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY, "row"]
        queued_docs = join_lookup(doc_sizes, sources, ["queue"]).withColumn(
            "source", col("queue.source")
        )
        queued_docs = with_exclusive_prefix_sums(
            queued_docs.drop("queue"), sort_keys, store, before=col("size")
        )
        documents = queued_docs.select(
            "row", *DOCUMENT_KEY, "source", "size", "source_size", "target"
        )
        schedule = _schedule_within_budget(queued_docs, budget, max_epochs, store)
        return MixPlan(keep(documents, "mix-documents"), keep(schedule, "mix-schedule"))


def _allocate_budget(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: int, store: Stage
) -> DataFrame:
    """Add each source's ``rank``, ``weight``, ``target`` and ``start`` (its global word offset)."""
    sources = with_exclusive_prefix_sums(
        sources, ["queue"], store, rank=lit(1), start=col("source_size")
    )
    weight = weights(col("queue.source"), col("rank")).cast("double")
    sources = store(sources.withColumn("weight", greatest(weight, lit(0.0))))

    # Water-filling: for each source in exhaustion order, assume only earlier ones are exhausted
    # and split the remaining budget by weight. No candidate exceeds the true level, so take the max.
    capacity = max_epochs * col("source_size")
    active_sources = sources.filter(col("weight") > 0)
    exhaustion_order = [capacity / col("weight"), "rank"]
    prefix_sums = with_exclusive_prefix_sums(
        active_sources, exhaustion_order, store, words=capacity, gone=col("weight")
    )
    remaining_weight = active_sources.agg(F.sum("weight")).scalar() - col("gone")
    words_per_weight = (budget - col("words")) / greatest(remaining_weight, "weight")
    level = (
        prefix_sums.select(words_per_weight.alias("level"))
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), level * col("weight"))
    )


def _schedule_within_budget(
    queued_docs: DataFrame, budget: float, max_epochs: int, store: Stage
) -> DataFrame:
    """Sort candidate occurrences by finish time and keep those whose midpoint is within budget."""
    eligible_docs = queued_docs.filter((col("size") > 0) & (col("weight") > 0))
    occurrences = eligible_docs.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    words_served = col("epoch") * col("source_size") + col("before") - col("start")
    finish_time = (words_served + col("size")) / col("weight")
    occurrences = occurrences.select(
        "row", "size", "epoch", "rank", finish_time.alias("finish")
    )
    occurrences = with_exclusive_prefix_sums(
        occurrences, ["finish", "rank"], store, position=col("size")
    )
    within_budget = col("position") + col("size") / 2 <= budget
    return occurrences.filter(within_budget).select("row", "size", "epoch", "position")
