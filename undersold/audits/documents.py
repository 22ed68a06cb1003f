"""Audits of stored HPI payloads and postcode pages: data quality, field coverage and revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    count,
    count_distinct,
    date_format,
    inline,
    lit,
    map_entries,
    substr,
    transform_values,
    when,
)

from undersold.operators.frames import latest_per_key
from undersold.operators.joins import find_duplicate_keys
from undersold.operators.windows import SplitWindow
from undersold.plans.area_lookup import area_pages, area_rows, page_problems
from undersold.plans.enrich import INDEX_KEY
from undersold.plans.price_index import (
    FETCH_ORDER,
    index_problems,
    index_records,
    extract_index_levels,
)
from undersold.session import materialize
from undersold.sources.json_records import accepted_records, parse_records
from undersold.sources.schemas import INDEX_NAMESPACE


def find_unusable_documents(payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the payloads, records and pages rejected from the index or lookup, with reasons."""
    index_rejects = index_problems(index_records(payloads)).select(
        lit("index").alias("source"),
        col("payload_id").alias("document_id"),
        "position",
        "problem",
    )
    lookup_rejects = page_problems(area_pages(pages)).select(
        lit("lookup").alias("source"), col("page_id").alias("document_id"), "problem"
    )
    return index_rejects.unionByName(lookup_rejects, allowMissingColumns=True)


def find_duplicate_join_keys(payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Find postcode area and region-month join keys duplicated within a single document.

    Such a document would fail the joins if used on its own as the lookup or index.
    """
    index_keys = extract_index_levels(index_records(payloads)).select(
        lit("index").alias("source"),
        col("payload_id").alias("document_id"),
        concat_ws("/", "region", date_format("index_month", "yyyy-MM")).alias(
            "join_key"
        ),
    )
    lookup_keys = area_rows(area_pages(pages)).select(
        lit("lookup"), "page_id", "postcode_area"
    )
    return find_duplicate_keys(index_keys.union(lookup_keys), index_keys.columns)


def count_payload_fields(
    payloads: DataFrame, namespace: str = INDEX_NAMESPACE
) -> DataFrame:
    """Count records and payloads by flattened field name and value type."""
    # Append a null entry to each record to get the total record count in the same pass.
    field_types = map_entries(
        transform_values("fields", lambda _, value: value["kind"])
    )
    entries = accepted_records(
        parse_records(payloads.select("payload_id", "payload"))
    ).select(
        "payload_id",
        inline(array_append(field_types, lit(None))).alias("field", "kind"),
    )
    counts = materialize(
        entries.groupBy("field", "kind").agg(
            count("*").alias("record_count"),
            count_distinct("payload_id").alias("payload_count"),
        )
    )
    field = col("field")
    total_records = counts.filter(field.isNull()).select("record_count").scalar()
    short_name = when(
        field.startswith(namespace), substr(field, lit(len(namespace) + 1))
    )
    return counts.filter(field.isNotNull()).select(
        "field",
        "kind",
        short_name.alias("short_name"),
        "record_count",
        "payload_count",
        (col("record_count") / total_records).alias("record_share"),
    )


def find_index_revisions(payloads: DataFrame) -> DataFrame:
    """Find changes in the headline HPI between consecutive fetches of each region and month."""
    levels = extract_index_levels(index_records(payloads)).select(
        *INDEX_KEY, *FETCH_ORDER, "hpi"
    )
    deduplicated_levels = latest_per_key(
        levels, [*INDEX_KEY, "payload_id"], ["position"]
    )
    window = SplitWindow(
        materialize(deduplicated_levels.filter(col("hpi").isNotNull())),
        INDEX_KEY,
        ["fetched_at", "payload_id"],
    )
    hpi = col("hpi")
    previous_hpi = col("previous_hpi")
    return (
        window.with_columns(
            {
                "previous_payload_id": window.lag("payload_id"),
                "previous_hpi": window.lag("hpi"),
            }
        )
        .filter(hpi != previous_hpi)
        .select(*INDEX_KEY, "payload_id", "previous_payload_id", hpi, previous_hpi)
        .withColumn("revision", hpi - previous_hpi)
    )
