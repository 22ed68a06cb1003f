"""Queries that expose each stage of the main pipeline over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from undersold.plans.discounts import (
    Discounts,
    area_attributes,
    prepare_sales,
    summarize_discounts,
)
from undersold.plans.enrich import (
    INDEX_COLUMNS,
    LOOKUP_COLUMNS,
    list_sales_by_index_month,
)
from undersold.plans.export import read_sorted_sales, write_sorted_sales
from undersold.plans.inputs import InputTables
from undersold.plans.pairs import PAIR_COLUMNS
from undersold.plans.price_index import STANDARD_SERIES, STUDY_PERIOD, prepare_index
from undersold.plans.run import DataFolder, run_discount_job
from undersold.plans.sales import HISTORY_COLUMNS, PAIRING_COLUMNS, link_history
from undersold.rules import CORRECTED_RULES
from undersold.session import scratch_path
from undersold.sources.schemas import SALE_COLUMNS
from undersold.sources.tables import table_path

# Index regions for the reported nations and their union.
NATIONAL_REGIONS = ("the-union", "alderland", "brynmark", "corvessa", "dunmarch")


def sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned sales with the address key that links repeat sales."""
    return InputTables(spark, folder).sales.select(*SALE_COLUMNS, "full_address")


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale with its address's previous and next sale, sale count and months held."""
    history = link_history(InputTables(spark, folder).sales.select(*PAIRING_COLUMNS))
    return history.select(*PAIRING_COLUMNS, *HISTORY_COLUMNS)


def eligible_sale_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales eligible as either leg of a pair: an ordinary, then a possibly forced sale."""
    legs = prepare_sales(InputTables(spark, folder).table("price_paid"))
    return legs.select(*SALE_COLUMNS, "full_address", *HISTORY_COLUMNS)


def sales_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned sales sorted by address and date, and return each sale's position."""
    path = scratch_path(spark, "sorted-sales")
    write_sorted_sales(InputTables(spark, folder).sales, path)
    return read_sorted_sales(spark, path).select(
        "position",
        "full_address",
        "transfer_date",
        "transaction_id",
        "price",
        "ppd_category",
    )


def sales_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sale to a nation by postcode prefix, defaulting to ``unknown``."""
    located_sales = InputTables(spark, folder).located_sales()
    return located_sales.select("transaction_id", "postcode", "prefix", "region")


def index_sales_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each index month to its sales, with the index level that applies to each sale."""
    inputs = InputTables(spark, folder)
    return list_sales_by_index_month(inputs.sales, inputs.market)


def hpi_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the monthly index per region from the stored responses."""
    data = DataFolder(spark, scratch_path(spark, "index-build"))
    index = data.ensure_index(lambda: InputTables(spark, folder).table("hpi_payloads"))
    return index.select(*INDEX_COLUMNS)


def hpi_index_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index from the stored responses, filtered to the nations from 1996 to 2019."""
    payloads = InputTables(spark, folder).table("hpi_payloads")
    return prepare_index(payloads, STUDY_PERIOD, NATIONAL_REGIONS, STANDARD_SERIES)


def postcode_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the lookup from postcode area to country from the stored pages."""
    data = DataFolder(spark, scratch_path(spark, "lookup-build"))
    lookup = data.ensure_lookup(
        lambda: InputTables(spark, folder).table("postcode_pages")
    )
    return lookup.select(*LOOKUP_COLUMNS)


def resale_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each possibly forced resale's discount to its index-adjusted previous price."""
    return Discounts.of(InputTables(spark, folder).resales()).detail


def resale_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each resale with all sale and lookup columns, so users can group by any of them."""
    detail = run_discount_job(
        spark,
        sales_path=table_path(folder, "price_paid"),
        payloads_path=None,
        pages_path=table_path(folder, "postcode_pages"),
        data_folder=scratch_path(spark, "detail-export"),
        index_path=table_path(folder, "hpi_monthly"),
        all_columns=True,
    ).detail
    return detail.select(
        *SALE_COLUMNS,
        "full_address",
        *HISTORY_COLUMNS,
        "postcode_area",
        area_attributes(detail).alias("area_attributes"),
        "region",
        "hpi",
        "hpi_lag",
        "hpi_ratio",
        "expected_price",
        "discount",
        "discount_conservative",
    )


def regional_discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average the positive forced sale discounts per nation, using the stored index and lookup."""
    return Discounts.of(InputTables(spark, folder).resales()).summary


def corrected_discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regional summary with the three known methodology issues corrected."""
    return summarize_discounts(InputTables(spark, folder).resales(CORRECTED_RULES))


def repeat_sale_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return consecutive sale pairs per address, with price growth and deviation from the index."""
    return InputTables(spark, folder).indexed_pairs().select(*PAIR_COLUMNS)
