"""Audit queries that run against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from undersold.audits import documents, exclusions, register
from undersold.plans.inputs import InputTables
from undersold.sources.schemas import SALE_COLUMNS


def sales_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw sales columns: null, empty, padded and distinct counts, and maximum length."""
    return register.profile_columns(
        InputTables(spark, folder).table("price_paid"), SALE_COLUMNS
    )


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate sales in the register, which inflate address histories."""
    return register.find_duplicate_sales(InputTables(spark, folder).sales)


def bulk_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely portfolio purchases and the discounts they distort."""
    inputs = InputTables(spark, folder)
    return register.find_bulk_purchases(inputs.sales, inputs.resales())


def unmatched_postcode_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find postcode prefixes unmatched in the region lookup and identify recoverable ones."""
    inputs = InputTables(spark, folder)
    return register.find_unmatched_prefixes(inputs.located_sales(), inputs.areas)


def approx_frequent_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses, postcodes and towns that each account for over 0.2% of all sales."""
    return register.find_frequent_places(InputTables(spark, folder).sales)


def exclusion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales that each filter excludes from the published mean."""
    return exclusions.count_exclusions(InputTables(spark, folder).indexed_history())


def resale_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each possibly forced sale is included in or excluded from the published mean."""
    return exclusions.explain_exclusions(InputTables(spark, folder).indexed_history())


def index_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the regions, months and series where eligible sales have no usable index level."""
    inputs = InputTables(spark, folder)
    return exclusions.find_index_gaps(inputs.sales, inputs.market)


def mismatched_lag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find resales whose previous price and previous index level come from different sales."""
    return exclusions.find_mismatched_lags(InputTables(spark, folder).resales())


def unusable_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payloads, records and pages rejected from the index or lookup, with reasons."""
    table = InputTables(spark, folder).table
    return documents.find_unusable_documents(
        table("hpi_payloads"), table("postcode_pages")
    )


def join_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The pages and responses that repeat a postcode area or a region's month."""
    table = InputTables(spark, folder).table
    return documents.find_duplicate_join_keys(
        table("hpi_payloads"), table("postcode_pages")
    )


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the frequency and value types of each field in the HPI payloads."""
    return documents.count_payload_fields(
        InputTables(spark, folder).table("hpi_payloads")
    )


def hpi_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find revisions to the published headline HPI between consecutive fetches."""
    return documents.find_index_revisions(
        InputTables(spark, folder).table("hpi_payloads")
    )
