"""Update jobs exposed as queries over a directory of input tables.

Each job stores its tables in a new scratch directory. To persist them between runs, use the
classes directly with your own path.
"""

from pyspark.sql import DataFrame, SparkSession

from undersold.plans.enrich import INDEX_KEY
from undersold.plans.inputs import InputTables
from undersold.plans.price_index import index_records
from undersold.session import scratch_path
from undersold.sources.stored import StoredTable
from undersold.updates.changes import measure_delays
from undersold.updates.discount_table import DiscountTable, classify_resale_changes
from undersold.updates.index_table import IndexTable
from undersold.updates.register import SalesRegister
from undersold.updates.versions import (
    union_published_sales,
    get_release_dates,
    sale_versions,
    summarize_by_release,
)


def sales_updates_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the monthly inserts, updates and deletes into the register and return its sales."""
    inputs = InputTables(spark, input_dir)
    register = SalesRegister(spark, scratch_path(spark, "register"))
    register.create(inputs.table("price_paid"))
    register.apply(inputs.table("price_paid_updates"))
    return register.sales()


def build_sales_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store every published version of each sale and return them with their validity intervals."""
    inputs = InputTables(spark, input_dir)
    versions = StoredTable(spark, scratch_path(spark, "sale-versions"))
    versions.replace(
        sale_versions(inputs.table("price_paid"), inputs.table("price_paid_updates"))
    )
    return versions.read().select(
        "transaction_id",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "price",
        "transfer_date",
        "postcode",
        "ppd_category",
    )


def summarize_registration_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize registration delays, which show how far back a release can change results."""
    return measure_delays(InputTables(spark, input_dir).table("price_paid_updates"))


def discounts_incremental_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh stored discounts with the monthly updates and return those that changed."""
    inputs = InputTables(spark, input_dir)
    discounts = DiscountTable(spark, scratch_path(spark, "discounts"), inputs.market)
    discounts.rebuild(inputs.sales)
    return classify_resale_changes(
        discounts.apply_changes(inputs.table("price_paid_updates"))
    )


def discount_summary_by_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the regional mean discounts as of each monthly release."""
    inputs = InputTables(spark, input_dir)
    updates = inputs.table("price_paid_updates")
    sales = inputs.table("price_paid")
    versions = sale_versions(sales, updates)
    published = union_published_sales(sales, updates)
    releases = get_release_dates(updates)
    return summarize_by_release(versions, releases, inputs.market, published=published)


def hpi_index_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert all fetched months and return the index with each row's upsert action."""
    inputs = InputTables(spark, input_dir)
    index = IndexTable(spark, scratch_path(spark, "index"))
    index.create(inputs.table("hpi_monthly"))
    actions = index.upsert(index_records(inputs.table("hpi_payloads")))
    return (
        index.levels()
        .join(actions, list(INDEX_KEY), "left")
        .fillna({"action": "unchanged"})
    )
