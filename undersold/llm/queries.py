"""Queries that run the corpus operators on a directory of tables with production settings.

The input tables are ``documents`` and, where needed, ``labels``, ``benchmark`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from undersold.llm.corpus import read_corpus
from undersold.llm.decontamination import contamination_report
from undersold.llm.katz import KatzModel
from undersold.llm.licenses import with_license_notices
from undersold.llm.mixing import cyclic_weights, plan_mix
from undersold.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from undersold.llm.phrase_index import PhraseIndex
from undersold.llm.quality import evaluate_quality, learn_quality_rules
from undersold.llm.rlz_dedup import remove_copied_spans
from undersold.llm.suffix_dedup import remove_repeated_passages
from undersold.llm.token_counts import tokenizer_path, with_token_counts
from undersold.llm.url_filter import UrlRule, classify_urls
from undersold.operators.frames import spread
from undersold.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MODEL_ORDER = 2
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
URL_RULES = (
    UrlRule("com", "/", allow=True),
    UrlRule("example.com", "/en/", allow=False),
    UrlRule("www.example.com", "/en/", allow=True),
    UrlRule("net", "/es/", allow=False),
    UrlRule("net", "/fr/", allow=False),
)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = spread(read_corpus(spark, sf_dir).select("doc_id", "text"))
    return with_token_counts(docs, tokenizer_path(TOKENIZER)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams, and the items it matches."""
    index = PhraseIndex.build(read_corpus(spark, sf_dir))
    return contamination_report(index, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report suffix array deduplication of 50-word passages against earlier documents."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(*_removal_digest())


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes, and any learned rule rejecting it."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "document.doc_id",
        *(f"counts.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "rule",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams, and flag the first per cluster."""
    groups = near_duplicate_groups(
        read_corpus(spark, sf_dir), SimilarityConfig(shingle_words=2)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    usage = plan_mix(read_corpus(spark, sf_dir), SOURCE_WEIGHTS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "allow_probability"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = KatzModel.fit(docs.filter(~held_out), MODEL_ORDER)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report Lempel-Ziv deduplication of 50-word windows against earlier documents."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    return remove_copied_spans(docs).select(*_removal_digest())


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licences, and how many notice words differ from the reference text."""
    docs = spread(read_corpus(spark, sf_dir).select("doc_id", "text"))
    license_names = sort_array(array_distinct("notices.license"))
    num_changed_words = size(flatten("notices.missing")) + size(
        flatten("notices.added")
    )
    return with_license_notices(docs).select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        nullif(concat_ws(",", license_names), lit("")).alias("licenses"),
        array_max("notices.saving").alias("best_saving"),
        num_changed_words.cast("long").alias("n_changed_words"),
    )


def _removal_digest() -> list[Column | str]:
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return [
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    ]
