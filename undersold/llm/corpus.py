"""Corpus loading and document keys that tolerate duplicate or null ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from undersold.operators.frames import named, require_columns, spread
from undersold.session import configure_text_batch_size
from undersold.sources.tables import read_table

# Composite key: the document id and a hash of its text.
DOCUMENT_KEY = ["doc_id", "text_key"]


def read_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Configure the session's batch size for text and read the ``documents`` table."""
    configure_text_batch_size(spark)
    return read_table(spark, input_dir, "documents")


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, partitioned to use all cores."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return spread(docs.select(*key_columns(), col("text").cast("string")))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    how: str,
    distinct: bool = False,
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``docs`` to per-document ``results`` on ``DOCUMENT_KEY`` and any ``further_keys``.

    Each input row is nested in a ``document`` struct to avoid column name collisions with the
    results. If ``distinct`` is set, documents are deduplicated on the join key.
    """
    doc_struct = struct(*map(named, docs.columns)).alias("document")
    key_names = [*DOCUMENT_KEY, *further_keys]
    keyed = results.withColumn("key", struct(*key_names)).drop(*key_names)
    # Cast up front: an implicit cast in the join would prevent reuse of the deduplication shuffle.
    key = struct(*key_columns(), *further_keys).cast(
        keyed.schema["key"].dataType.simpleString()
    )
    nested_docs = docs.select(key.alias("key"), doc_struct)
    if distinct:
        nested_docs = nested_docs.dropDuplicates(["key"])
    return nested_docs.join(keyed, "key", how).drop("key")
