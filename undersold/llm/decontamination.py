"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from undersold.llm.corpus import DOCUMENT_KEY, join_document_results
from undersold.llm.phrase_index import PhraseIndex
from undersold.llm.scratch import ScratchDirectory, keep

WINDOW_WORDS = 13
MIN_PERCENT = 5


def contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's word n-gram overlap with the benchmark items.

    Returns:
        One row per document, including duplicates and those with null ids: ``doc_id``,
        ``text_key``, ``n_words``, ``n_hit`` (words covered by any match), the sorted distinct
        ``item_ids`` as strings, and ``contaminated`` (``n_hit`` is positive and at least
        ``min_percent`` percent of ``n_words``). Null and empty texts are never contaminated,
        and an empty benchmark flags nothing. Items without an id count towards ``n_hit`` but
        are omitted from ``item_ids``. An empty index returns no rows.
    """
    doc_keys = ["segment", "row"]
    preceding_window = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("end") - greatest("start", F.max("end").over(preceding_window))
    matches = index.search(benchmark, window_words, slop)
    hits = (
        matches.withColumn("fresh", greatest(newly_covered, lit(0)))
        .groupBy(*doc_keys)
        .agg(F.sum("fresh").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hits, doc_keys, "left")
        .select(
            *DOCUMENT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``contamination_report``, preserving all columns."""
    with ScratchDirectory(docs.sparkSession, "decontamination") as scratch:
        index = PhraseIndex.build(docs, scratch.new_path())
        report = contamination_report(index, benchmark, window_words, min_percent)
        contaminated = keep(
            report.filter("contaminated").select(*DOCUMENT_KEY), "contaminated"
        )
    return join_document_results(docs, contaminated, "anti").select("document.*")
