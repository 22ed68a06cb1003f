"""Queries over the raw CSV lines, JSON responses and HTML pages in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from undersold.operators.frames import select_namespace
from undersold.sources.html_tables import extract_html_table
from undersold.sources.json_records import (
    TYPE_MISMATCH_COLUMN,
    extract_json_records,
    flatten_json_records,
    records_to_table,
)
from undersold.sources.sales_csv import rejected_lines
from undersold.sources.schemas import INDEX_NAMESPACE
from undersold.sources.tables import read_table


def sales_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw CSV lines that can't be loaded, each with its rejection reason."""
    rejected = rejected_lines(read_table(spark, folder, "price_paid_csv"))
    return rejected.select("line_id", "file_name", "reason", "line_text")


def json_records_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each index response's records as JSON strings, regardless of its envelope."""
    records = extract_json_records(_read_payloads(spark, folder)).reported()
    return records.select("payload_id", "position", "list_key", "field_count", "record")


def json_records_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each index response's records into one row per field."""
    return flatten_json_records(_read_payloads(spark, folder))


def json_records_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return all index records as a wide table with one column per field in the index namespace."""
    wide = records_to_table(_read_payloads(spark, folder), INDEX_NAMESPACE)
    return select_namespace(
        wide, INDEX_NAMESPACE, keep=["payload_id", "position", TYPE_MISMATCH_COLUMN]
    )


def html_first_table(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cells of each stored page's first table, labeled with their column headers."""
    pages = read_table(spark, folder, "postcode_pages").select("page_id", "html")
    return extract_html_table(pages).reported()


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hpi_payloads").select("payload_id", "payload")
