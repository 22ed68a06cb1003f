"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

The probability of a seen n-gram is its discounted count divided by its context total. An unseen
n-gram backs off to the lower-order probability, scaled by a weight that makes its context's
probabilities sum to one. The mass discounted from unigrams is the unknown-word probability.

N-grams are stored without pruning, in one Parquet table per order. Only the discounts and a
bounded list of frequent words are collected to the driver.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, least, lit, log10

from undersold.llm.arrays import lengths_to_offsets, decode_varints
from undersold.llm.corpus import select_keyed_texts
from undersold.llm.hot_keys import join_lookup
from undersold.llm.ngram_batches import (
    BEGIN,
    TaskLimits,
    encode_batches,
    encode_tokens,
    count_ngrams,
    count_tokens,
    frequent_hashes,
    look_up_ngrams,
    decode_lookup_results,
    word_columns,
)
from undersold.llm.scratch import ScratchDirectory, keep, materialize_table
from undersold.session import scratch_path

# Counts above this threshold are not discounted.
MAX_DISCOUNTED = 5

_SUMMARY_SCHEMA = "tokens long, types long, total long, unknown double, discounts array<array<double>>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class ModelSummary(NamedTuple):
    """Summary statistics of a fitted model.

    Attributes:
        tokens, types: The total and distinct numbers of training tokens.
        total, unknown: The unigram denominator, and the pseudo-count of an unknown word.
        discounts: For each order, the discount factors for counts 1 to ``MAX_DISCOUNTED``.
    """

    tokens: int
    types: int
    total: int
    unknown: float
    discounts: list[list[float]]


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model.

    Text is split on ASCII whitespace, A to Z is lowercased, and an end token is appended.

    Attributes:
        tables: For each order, every n-gram's word codes and ``count``. Lower-order tables also
            hold its context ``total`` and ``log_weight``, or zeros if it is never a context.
        frequent: The hashes of the frequent words, which are assigned short codes.
    """

    summary: ModelSummary
    tables: list[DataFrame]
    frequent: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        path: str | None = None,
        portions: TaskLimits = TaskLimits(),
    ) -> "KatzModel":
        """Fit a model on all rows, including duplicates, and write it to a new directory.

        ``path`` defaults to a shared scratch location. Null text is treated as empty and yields
        only the end token. If discounting frees no mass from a context, its total is incremented
        by one to avoid zero probabilities.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        spark = docs.sparkSession
        texts = select_keyed_texts(docs)
        path = path or scratch_path(spark, "katz-model")
        with ScratchDirectory(spark, "katz-counts") as scratch:

            def store_counts(counts: DataFrame, ngram_order: int) -> DataFrame:
                if ngram_order == order:
                    return materialize_table(counts, f"{path}/order-{order}")
                return scratch.store(counts)

            token_counts = scratch.store(count_tokens(texts, portions))
            frequent = frequent_hashes(token_counts, portions)
            frequent_bc = spark.sparkContext.broadcast(frequent)
            counts, contexts = (
                store_counts(encode_tokens(token_counts, frequent_bc), 1),
                None,
            )
            summary = _summarize(counts.filter(col("word_1") != BEGIN))
            shards = portions.shards(summary.tokens)
            for length in range(1, order):
                next_counts = count_ngrams(
                    texts, frequent_bc, length + 1, shards, portions
                )
                next_counts = store_counts(next_counts, length + 1)
                summary.discounts.append(_summarize(next_counts).discounts[0])
                contexts = scratch.store(
                    _compute_backoff_weights(
                        next_counts, counts, contexts, summary, scratch
                    )
                )
                table = counts.join(contexts, word_columns(length), "left").fillna(0)
                materialize_table(table, f"{path}/order-{length}")
                counts = next_counts
        code_table = pa.table({"code": np.arange(len(frequent)), "hash": frequent})
        materialize_table(spark.createDataFrame(code_table), f"{path}/frequent")
        materialize_table(
            spark.createDataFrame([summary], _SUMMARY_SCHEMA).coalesce(1),
            f"{path}/summary",
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by ``fit``."""
        summary = ModelSummary(*spark.read.parquet(f"{path}/summary").first())
        orders = range(1, len(summary.discounts) + 1)
        tables = [spark.read.parquet(f"{path}/order-{order}") for order in orders]
        frequent = (
            spark.read.parquet(f"{path}/frequent").toArrow().sort_by("code")["hash"]
        )
        return cls(summary, tables, frequent.to_numpy())

    def score(self, docs: DataFrame, portions: TaskLimits = TaskLimits()) -> DataFrame:
        """Score the full text of every row, including duplicates and rows with a null ID.

        Null text is treated as empty. Other columns are ignored, and empty input returns no rows.

        Returns:
            ``doc_id``; ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``score``,
            the text's log10 probability; and ``base_score``, its log10 probability under a
            unigram model with add-one smoothing. Both scores are 0 if the training set was empty.
        """
        spark, summary = docs.sparkSession, self.summary

        def score_batch(batch: pa.Table, lookup_results: pa.Table) -> pa.Table:
            return _score_batch(batch, lookup_results, summary)

        with ScratchDirectory(spark, "katz-scoring") as scratch:
            frequent_bc = spark.sparkContext.broadcast(self.frequent)
            batches = scratch.store(
                encode_batches(select_keyed_texts(docs), frequent_bc, portions)
            )
            n_tokens = (
                batches.select(explode("lengths")).agg(F.sum("col")).first()[0] or 0
            )
            shards = portions.shards(max(n_tokens, summary.tokens))
            lookup_results = [
                scratch.store(
                    look_up_ngrams(batches, table, order, shards, portions)
                ).withColumn("order", lit(order))
                for order, table in enumerate(self.tables, 1)
            ]
            lookup_results = reduce(DataFrame.union, lookup_results)
            cogrouped = batches.groupBy("batch").cogroup(
                lookup_results.groupBy("batch")
            )
            return keep(
                cogrouped.applyInArrow(score_batch, _SCORES_SCHEMA), "katz-scores"
            )


def good_turing_discounts(frequencies: dict[int, int]) -> list[float]:
    """Compute Katz discount factors for counts from 1 up, given the number of n-grams per count.

    A factor falls back to 1 when sparse data leaves it undefined or outside (0, 1].
    """
    masses = [count * frequencies.get(count, 0) for count in range(MAX_DISCOUNTED + 2)]
    with np.errstate(all="ignore"):
        cutoff_ratio = np.divide(masses[-1], masses[1])
        factors = (np.divide(masses[2:], masses[1:-1]) - cutoff_ratio) / (
            1 - cutoff_ratio
        )
    return np.where((factors > 0) & (factors <= 1), factors, 1.0).tolist()


def _summarize(counts: DataFrame) -> ModelSummary:
    """Summarize the n-grams of one order, treating them as sharing a single empty context."""
    capped_count = least("count", lit(MAX_DISCOUNTED + 2))
    histogram = counts.groupBy(capped_count).agg(F.count("*"), F.sum("count")).collect()
    frequencies = {count: n_ngrams for count, n_ngrams, _ in histogram}
    discounts = good_turing_discounts(frequencies)
    n_tokens = sum(mass for _, _, mass in histogram)
    freed_mass = sum(
        (1 - d) * count * frequencies.get(count, 0)
        for count, d in enumerate(discounts, 1)
    )
    pseudo_count = int(freed_mass == 0)
    return ModelSummary(
        n_tokens,
        sum(frequencies.values()),
        n_tokens + pseudo_count,
        freed_mass + pseudo_count,
        [discounts],
    )


def _compute_backoff_weights(
    ngrams: DataFrame,
    lower_order_counts: DataFrame,
    lower_order_contexts: DataFrame | None,
    summary: ModelSummary,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute ``total`` and backoff ``log_weight`` per context for the summary's highest order."""
    word_cols = word_columns(len(summary.discounts))
    context_cols = word_cols[:-1]
    suffix_cols = word_cols[1:]
    joined = join_lookup(
        ngrams, lower_order_counts.toDF(*suffix_cols, "shorter_count"), suffix_cols
    )
    sums = joined.groupBy(*context_cols).agg(
        F.sum("count").alias("count"),
        F.sum(col("count") - _discounted_count("count", summary.discounts[-1])).alias(
            "freed"
        ),
        F.sum(_discounted_count("shorter_count", summary.discounts[-2])).alias(
            "claimed"
        ),
    )
    if lower_order_contexts is None:
        sums = sums.withColumn("shorter_total", lit(summary.total))
    else:
        totals = lower_order_contexts.drop("log_weight").toDF(
            *context_cols[1:], "shorter_total"
        )
        sums = join_lookup(scratch.store(sums), totals, context_cols[1:])
    pseudo_count = (col("freed") == 0).cast("long")
    total = col("count") + pseudo_count
    unseen_mass = (col("shorter_total") - col("claimed")) / col("shorter_total")
    log_weight = log10((col("freed") + pseudo_count) / total / unseen_mass)
    return sums.select(
        *context_cols, total.alias("total"), log_weight.alias("log_weight")
    )


def _discounted_count(count_col: str, discounts: list[float]) -> Column:
    index = least(count_col, lit(MAX_DISCOUNTED + 1)).cast("int")
    return col(count_col) * element_at(lit([*discounts, 1.0]), index)


def _score_batch(
    batch: pa.Table, lookup_results: pa.Table, summary: ModelSummary
) -> pa.Table:
    codes = decode_varints(batch["codes"])
    lengths = batch["lengths"][0].values.to_numpy()
    orders = range(1, len(summary.discounts) + 1)
    stats_by_order = {
        n: decode_lookup_results(
            lookup_results.filter(pc.field("order") == n), codes, n
        )
        for n in orders
    }

    def log_probability(order: int, positions: np.ndarray) -> np.ndarray:
        counts = stats_by_order[order][0][positions]
        factors = np.array([0.0, *summary.discounts[order - 1], 1.0])
        discounted = counts * factors[np.minimum(counts, len(factors) - 1)]
        seen = counts > 0
        if order == 1:
            return np.log10(np.where(seen, discounted, summary.unknown) / summary.total)
        _, totals, log_weights = stats_by_order[order - 1]
        log_probs = log_weights.view(np.float64)[positions - 1]
        log_probs[seen] = np.log10(discounted[seen] / totals[positions[seen] - 1])
        log_probs[~seen] += log_probability(order - 1, positions[~seen])
        return log_probs

    positions = np.flatnonzero(codes != BEGIN)
    counts = stats_by_order[1][0][positions]
    doc_offsets = lengths_to_offsets(lengths - 1)[:-1]
    base_log_probs = np.log10((counts + 1) / (summary.tokens + summary.types + 1))
    return pa.table(
        {
            "doc_id": batch["doc_ids"][0].values,
            "n_tokens": lengths - 1,
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(base_log_probs, doc_offsets),
            "score": np.add.reduceat(
                log_probability(orders[-1], positions), doc_offsets
            ),
        }
    )
