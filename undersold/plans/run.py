"""The end-to-end job and the tables it stores in its data folder.

The prepared index and lookup are stored once and reused by later runs. To resume an interrupted
job, rerun it: complete tables are reused as they are, and the others are rebuilt.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from undersold.plans import area_lookup, price_index
from undersold.plans.discounts import (
    DETAIL_COLUMNS,
    Discounts,
    build_resale_details,
    prepare_sales,
    price_resales,
)
from undersold.plans.enrich import Market
from undersold.plans.price_index import FETCH_ORDER, STUDY_PERIOD, Period
from undersold.plans.sales import PRICING_COLUMNS, clean_sales
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import run_concurrently, stage
from undersold.sources.sales_csv import read_sales_csv
from undersold.sources.stored import StoredTable
from undersold.sources.tables import is_table_path, read_documents

logger = logging.getLogger(__name__)


class DataFolder:
    """The job's stored tables.

    Attributes:
        index: The monthly index, excluding the seasonally adjusted series.
        lookup: The postcode area lookup, excluding the area name column.
        index_problems: Payloads and records rejected while building the index.
        page_problems: Pages rejected while building the lookup.
        discounts: The per-resale detail from the latest run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.index = StoredTable(spark, f"{path}/index")
        self.lookup = StoredTable(spark, f"{path}/lookup")
        self.index_problems = StoredTable(spark, f"{path}/index_problems")
        self.page_problems = StoredTable(spark, f"{path}/page_problems")
        self.discounts = StoredTable(spark, f"{path}/discounts")

    def ensure_index(
        self, read_payloads: Callable[[], DataFrame], period: Period = STUDY_PERIOD
    ) -> DataFrame:
        """Return the stored index, reading payloads to build it only if missing or incomplete."""

        def build() -> DataFrame:
            records = stage(price_index.index_records(read_payloads()), "index-records")
            _, index = run_concurrently(
                records.sparkSession,
                lambda: _report_problems(
                    self.index_problems, price_index.index_problems(records)
                ),
                lambda: price_index.get_latest_levels(
                    price_index.filter_index(records, period), None
                ),
            )
            return index.drop(*FETCH_ORDER)

        return self.index.read_or_build(build)

    def ensure_lookup(self, read_pages: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored lookup, reading pages to build it only if missing or incomplete."""

        def build() -> DataFrame:
            parsed_pages = stage(area_lookup.area_pages(read_pages()), "area-pages")
            _, lookup = run_concurrently(
                parsed_pages.sparkSession,
                lambda: _report_problems(
                    self.page_problems, area_lookup.page_problems(parsed_pages)
                ),
                lambda: area_lookup.get_latest_areas(parsed_pages),
            )
            return lookup

        return self.lookup.read_or_build(build)


def run_discount_job(
    spark: SparkSession,
    sales_path: str,
    payloads_path: str | None,
    pages_path: str | None,
    data_folder: str,
    rules: Rules = DEFAULT_RULES,
    period: Period = STUDY_PERIOD,
    multi_line: bool = False,
    index_path: str | None = None,
    all_columns: bool = False,
) -> Discounts:
    """Compute forced sale discounts from raw sales, index responses and postcode pages.

    Args:
        spark: The Spark session.
        sales_path: The full sales register: headerless 16-column CSV, or a ``.parquet`` table.
        payloads_path: The index responses, in a format ``read_documents`` accepts. May be None
            once the index is stored.
        pages_path: The postcode pages, in the same formats. May be None once the lookup is stored.
        data_folder: Root path of the job's ``DataFolder``.
        rules: The methodology's thresholds and flags.
        period: The range of months to include if the index has to be built.
        multi_line: Whether quoted fields in the sales CSV may contain line breaks.
        index_path: A prepared index in plain Parquet, used as is instead of the stored one.
        all_columns: Whether the detail output includes all sale and lookup columns.

    Raises:
        DuplicateKeyError: If the stored lookup or index contains duplicate keys.
    """
    data = DataFolder(spark, data_folder)
    for table, source in (
        (data.index, index_path or payloads_path),
        (data.lookup, pages_path),
    ):
        if source is None and not table.exists():
            raise ValueError(
                f"{table.path} lacks a table, and no input was given to build it from"
            )

    read = partial(read_documents, spark)

    def ensure_index() -> DataFrame:
        if index_path:
            return spark.read.parquet(index_path)
        return data.ensure_index(
            lambda: read(payloads_path, "payload_id", "payload"), period
        )

    sales, index, lookup = run_concurrently(
        spark,
        lambda: _read_sales(spark, sales_path, multi_line, all_columns),
        ensure_index,
        lambda: data.ensure_lookup(lambda: read(pages_path, "page_id", "html")),
    )
    if all_columns:
        detail = build_resale_details(prepare_sales(sales, rules), index, lookup, rules)
    else:
        detail = price_resales(sales, Market.checked(index, lookup), rules).select(
            *DETAIL_COLUMNS
        )
    data.discounts.replace(detail)
    return Discounts.of(data.discounts.read(), detail.columns)


def _read_sales(
    spark: SparkSession, path: str, multi_line: bool, raw: bool
) -> DataFrame:
    """Read the sales and, unless ``raw`` is set, clean them and select the pricing columns."""
    is_table = is_table_path(path)
    sales = (
        spark.read.parquet(path)
        if is_table
        else read_sales_csv(spark, path, multi_line)
    )
    if not raw:
        sales = clean_sales(sales).select(*PRICING_COLUMNS)
    # Stage CSV input: it is slow to parse, and linking scans the sales more than once.
    return sales if is_table else stage(sales, "sales")


def _report_problems(table: StoredTable, problems: DataFrame) -> None:
    observation = Observation()
    table.replace(problems.observe(observation, F.count("*").alias("rows")))
    count = observation.get["rows"]
    if count:
        logger.warning(
            "%d unusable document(s) or record(s) are listed in %s", count, table.path
        )
