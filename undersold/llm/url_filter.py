"""Rule-based URL filtering, falling back to two character language models when no rule matches.

One model is trained on the URLs that the rules allow and one on those they block. A URL's score
is its per-character log-likelihood ratio. A logistic curve fitted on held-out URLs converts the
score to the probability that the URL should be allowed.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# These characters never occur in a host or path, so they are safe as start and end sentinels.
_START, _END = "?", "#"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_NGRAM_CACHE_SIZE = 1 << 17


class UrlRule(NamedTuple):
    """Allow or block rule that matches on a host (including subdomains) and a path prefix."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


def with_rule_verdicts(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, the longest matching ``rule``, and its ``allows`` flag.

    A null URL, or one without ``://``, has an empty host and path. If no rule matches, ``rule``
    and ``allows`` are null. Ties in rule length go to the longer host, then to the blocking rule.
    """
    url_parts = [
        coalesce(regexp_extract("url", _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    ]
    lowercase_host = translate(
        url_parts[0], string.ascii_uppercase, string.ascii_lowercase
    )
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, allows: boolean>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), -len(rule.host), rule.allow)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        verdict = struct(lit(str(rule)).alias("rule"), lit(rule.allow).alias("allows"))
        best_match = best_match.when(is_match, verdict)
    parsed = pages.withColumns({"host": lowercase_host, "path": url_parts[1]})
    return parsed.withColumns(
        {"rule": best_match["rule"], "allows": best_match["allows"]}
    )


@dataclass(frozen=True)
class UrlModel:
    """Two variable-order Markov models with Witten-Bell smoothing, and their calibration.

    Attributes:
        order: Maximum context length, in characters.
        allowed, blocked: Map each context to its escape (backoff) probability and the probability
            of each next character before interpolation with shorter contexts.
        slope, intercept: Linear coefficients that map a score to the log-odds of being allowed.
    """

    order: int
    allowed: dict[str, tuple[float, dict[str, float]]]
    blocked: dict[str, tuple[float, dict[str, float]]]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, labeled: DataFrame, order: int = 4, max_grams: int = 200_000
    ) -> "UrlModel":
        """Fit on the ``host``, ``path`` and ``allows`` columns, ignoring unlabeled rows.

        Uses 80% of the data for n-gram counts and holds out 20% for calibration. N-grams that make
        up less than ``1 / max_grams`` of a model's counts are pruned and back off to a shorter
        context, which makes the order variable and bounds the model size. If either class has no
        training examples, every URL gets probability 0.5.
        """
        examples = labeled.filter(col("allows").isNotNull()).select(
            "allows", _address()
        )
        is_held_out = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
        models = defaultdict(dict)
        for ngram in _count_ngrams(
            examples.filter(~is_held_out), order, max_grams
        ).toLocalIterator():
            escape_prob, char_probs = models[ngram.allows].get(ngram.context, (1.0, {}))
            char_probs[ngram.character] = ngram.share
            models[ngram.allows][ngram.context] = (
                escape_prob - ngram.share,
                char_probs,
            )
        if len(models) < 2:
            return cls(order, {}, {})
        model = cls(order, models[True], models[False])
        # Smoothing bounds the score range, so the histogram is small enough to collect.
        score = F.round(model.score(labeled.sparkSession, col("address")), 2)
        histogram = (
            examples.filter(is_held_out).groupBy(score, "allows").count().collect()
        )
        if len({row.allows for row in histogram}) < 2:
            return model
        slope, intercept = _fit_logistic(*np.array(sorted(histogram), float).T)
        return replace(model, slope=slope, intercept=intercept)

    def score(self, spark: SparkSession, address: Column) -> Column:
        """Return the allow/block log-likelihood ratio of a host and path, in nats per character."""
        order = self.order
        models_broadcast = spark.sparkContext.broadcast((self.allowed, self.blocked))

        @arrow_udf(DoubleType())
        def score_addresses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _build_scorer(*models_broadcast.value, order)
            for addresses in batches:
                yield pa.array(map(scorer, addresses.to_pylist()), pa.float64())

        return score_addresses(address)

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability that a URL with this score should be allowed."""
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Add an allow or block ``verdict`` from the matching rule, falling back to the model.

    Also adds ``score``, ``allow_probability`` and the columns of ``with_rule_verdicts``,
    overwriting existing columns with those names. Rows are classified independently, without
    truncation or deduplication. Null URLs and URLs without a host are blocked; a probability of
    exactly 0.5 is allowed. Empty input returns no rows. By default the model is fitted on
    ``pages``.
    """
    labeled = with_rule_verdicts(pages, rules)
    model = model or UrlModel.fit(labeled)
    scored = labeled.withColumn("score", model.score(pages.sparkSession, _address()))
    scored = scored.withColumn("allow_probability", model.probability(col("score")))
    model_allows = (col("host") != "") & (col("allow_probability") >= 0.5)
    verdict = when(coalesce("allows", model_allows), "allow").otherwise("block")
    return scored.withColumn("verdict", verdict)


def _address() -> Column:
    return concat("host", "path").alias("address")


def _count_ngrams(examples: DataFrame, order: int, max_grams: int) -> DataFrame:
    """Count frequent (``context``, ``character``) pairs, with Witten-Bell probability ``share``."""
    padded = examples.select(
        "allows", concat(lit(_START * order), "address", lit(_END)).alias("marked")
    )
    # The lookahead extracts overlapping n-grams in one pass, regardless of URL length.
    ngrams = regexp_extract_all("marked", lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    grouped_ngrams = padded.select("allows", explode(ngrams).alias("gram")).groupBy(
        "allows", "gram"
    )
    contexts = array(
        *(substring("gram", 1 + offset, order - offset) for offset in range(order + 1))
    )
    counts = (
        grouped_ngrams.count()
        .withColumn("context", explode(contexts))
        .groupBy("allows", "context", substring("gram", -1, 1).alias("character"))
        .agg(F.sum("count").alias("count"))
    )
    totals = examples.groupBy("allows").agg(
        F.sum(F.length("address") + 1).alias("characters")
    )
    char_prob = col("count") / F.sum(col("count") + 1).over(
        Window.partitionBy("allows", "context")
    )
    return (
        counts.withColumn("share", char_prob)
        .join(broadcast(totals), "allows")
        .filter(col("count") >= col("characters") * (order + 1) / max_grams)
        .orderBy("allows", "context", "character")
    )


def _build_scorer(allowed: dict, blocked: dict, order: int) -> Callable[[str], float]:
    @lru_cache(_NGRAM_CACHE_SIZE)
    def log_ratio(ngram: str) -> float:
        return log(
            next_char_probability(allowed, ngram)
            / next_char_probability(blocked, ngram)
        )

    def score(address: str) -> float:
        padded = _START * order + address + _END
        length = len(address) + 1
        return (
            sum([log_ratio(padded[i : i + order + 1]) for i in range(length)]) / length
        )

    return score


def next_char_probability(model: dict, ngram: str) -> float:
    """Return the probability of the last character of ``ngram`` given the preceding context."""
    probability = _UNSEEN_PROBABILITY
    for start in reversed(range(len(ngram))):
        if ngram[start:-1] not in model:
            break
        escape_prob, char_probs = model[ngram[start:-1]]
        probability = char_probs.get(ngram[-1], 0.0) + escape_prob * probability
    return probability


def _fit_logistic(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
    n_allowed = counts @ labels
    n_blocked = counts @ (1 - labels)
    targets = np.where(labels, (n_allowed + 1) / (n_allowed + 2), 1 / (n_blocked + 2))
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return counts @ (np.logaddexp(0, logits) - targets * logits) / counts.sum()

    coefs = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (counts * (targets - probs)))[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-12:
            return float(coefs[0]), float(coefs[1])
        coefs = coefs + step
