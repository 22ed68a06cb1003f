"""Query wrappers that run a streaming job over all available input and return its result.

Each query starts in a new scratch directory. To resume a job or run it continuously, use its
class directly with a persistent directory.
"""

from pyspark.sql import DataFrame, SparkSession

from undersold.plans.inputs import InputTables
from undersold.session import scratch_path
from undersold.sources import schemas
from undersold.sources.sales_csv import summarize_deliveries
from undersold.sources.tables import stream_table
from undersold.streaming.change_feed import RegisterUpdater, ReleaseMonitor
from undersold.streaming.deliveries import DeliveryLoader
from undersold.streaming.discounts import DiscountMaintainer, IndexRepricer
from undersold.updates.register import classify_applied_changes


def stream_sales_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the CSV deliveries as a stream, and return a summary per file."""
    job = DeliveryLoader(spark, scratch_path(spark, "delivery-stream"))
    job.catch_up(
        stream_table(spark, input_dir, "price_paid_csv", schemas.DELIVERY_LINES_SCHEMA)
    )
    return summarize_deliveries(job.tables())


def stream_updates_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the change feed to the register, and return each transaction's latest valid change."""
    base = InputTables(spark, input_dir).table("price_paid")
    job = RegisterUpdater(spark, scratch_path(spark, "register-stream"), base)
    job.catch_up(
        stream_table(
            spark, input_dir, "price_paid_updates", schemas.SALE_UPDATES_SCHEMA
        )
    )
    return classify_applied_changes(job.register, base)


def stream_release_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count additions, corrections, deletions and late arrivals per release and nation."""
    lookup = InputTables(spark, input_dir).table("postcode_areas")
    job = ReleaseMonitor(spark, scratch_path(spark, "activity-stream"), lookup)
    job.catch_up(
        stream_table(
            spark, input_dir, "price_paid_updates", schemas.SALE_UPDATES_SCHEMA
        )
    )
    return job.activity()


def stream_resale_discounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest all sales as a stream, and return the resale discounts."""
    index, lookup = map(
        InputTables(spark, input_dir).table, ["hpi_monthly", "postcode_areas"]
    )
    job = DiscountMaintainer(
        spark, scratch_path(spark, "discount-stream"), index, lookup
    )
    job.catch_up(stream_table(spark, input_dir, "price_paid", schemas.SALES_SCHEMA))
    return job.discounts.read().select(
        "transaction_id",
        "region",
        "transfer_date",
        "price",
        "expected_price",
        "discount",
        "discount_conservative",
    )


def stream_index_repricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest all new and revised index responses as a stream, and return the regional summary."""
    inputs = InputTables(spark, input_dir)
    index, lookup = map(inputs.table, ["hpi_monthly", "postcode_areas"])
    job = IndexRepricer(
        spark, scratch_path(spark, "index-stream"), inputs.sales, index, lookup
    )
    job.catch_up(
        stream_table(spark, input_dir, "hpi_payloads", schemas.PAYLOADS_SCHEMA)
    )
    return job.summary.read()
