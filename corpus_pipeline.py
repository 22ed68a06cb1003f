"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return the ``documents`` columns and pass extra columns through unchanged.

Every stage processes full texts of any length and returns empty output for empty input. The first
stage drops null and empty texts; later stages pass them through until source mixing excludes them.
The second stage removes duplicate rows. Null IDs sort last and are excluded from passage matching,
a null source is treated as a separate source, and other nulls are preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from undersold.llm.corpus import read_corpus, configure_text_batch_size
from undersold.llm.decontamination import drop_contaminated
from undersold.llm.mixing import plan_mix
from undersold.llm.near_duplicates import drop_near_duplicates
from undersold.llm.quality import drop_low_quality, learn_quality_rules
from undersold.llm.queries import SOURCE_WEIGHTS
from undersold.llm.scratch import ScratchDirectory, keep
from undersold.llm.suffix_dedup import remove_repeated_passages
from undersold.operators.frames import named
from undersold.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from ``labels``."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    configure_text_batch_size(spark)
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and drop documents that become empty."""
    configure_text_batch_size(spark)
    doc_struct = struct(*map(named, docs.columns)).alias("document")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", doc_struct))
    is_modified = col("n_removed") > 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("document.n_chars"))
        updated_doc = updated_doc.withField("n_chars", n_chars)
    remaining_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return remaining_df.select(updated_doc.alias("document")).select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from ``benchmark``."""
    configure_text_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``epoch`` and ``position``."""
    configure_text_batch_size(spark)
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), "training-mix")
