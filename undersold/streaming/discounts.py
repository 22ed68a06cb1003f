"""Streaming jobs that update discounts as sales are registered or the index is revised.

State is persisted in stored tables rather than in per-key streaming state: a late sale needs the
full history of its address, which can be too large for a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from undersold.plans.discounts import LEG_COLUMNS, price_legs, summarize_discounts
from undersold.plans.eligibility import select_pricing_legs
from undersold.plans.enrich import (
    Market,
    area_dimension,
    index_dimension,
    join_monthly_index,
    join_postcode_area,
)
from undersold.plans.price_index import index_problems, index_records
from undersold.plans.sales import clean_sales
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import materialize, run_concurrently
from undersold.sources.stored import DEFAULT_BUCKETS, StoredTable
from undersold.streaming.job import StreamingJob
from undersold.updates.discount_table import DiscountTable
from undersold.updates.index_table import IndexTable


class DiscountMaintainer(StreamingJob):
    """Consumes a stream of raw sales and reprices the tail of each affected address history.

    Attributes:
        discounts: The cleaned sales ingested so far, and their resale discounts.

    Raises:
        DuplicateKeyError: If the lookup or the index contains duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: DataFrame,
        lookup: DataFrame,
        rules: Rules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self.discounts = DiscountTable(
            spark, folder, Market.checked(index, lookup), rules, buckets
        )

    def process_batch(self, raw_sales: DataFrame, batch_id: int) -> None:
        """Clean and store one micro-batch, and refresh the affected discounts."""
        self.discounts.add_sales(clean_sales(raw_sales), batch_id)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process_batch)


class IndexRepricer(StreamingJob):
    """Upserts a stream of index responses and recomputes the regional summary.

    Leg eligibility doesn't depend on the index, so the register's sales are linked only once,
    and each batch just reprices the stored legs.

    Attributes:
        index: The current index table, initialized from the given index.
        summary: The regional summary based on the current index.
        problems: The rejected payloads and invalid records so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sales: DataFrame,
        index: DataFrame,
        lookup: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.index = IndexTable(spark, f"{folder}/index")
        self.summary = StoredTable(spark, f"{folder}/summary")
        self.problems = StoredTable(spark, f"{folder}/index_problems")
        self._rules = rules

        def build_legs() -> DataFrame:
            legs = select_pricing_legs(sales, rules)
            return join_postcode_area(legs, area_dimension(lookup), rules).select(
                *LEG_COLUMNS
            )

        legs_table = StoredTable(spark, f"{folder}/legs")
        self._legs, _ = run_concurrently(
            spark,
            lambda: legs_table.read_or_build(build_legs),
            lambda: self.index.create(index),
        )

    def process_batch(self, payloads: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of responses and recompute the summary."""
        records = materialize(index_records(payloads))
        self.problems.append(index_problems(records), batch_id)
        self.index.upsert(records)
        legs = join_monthly_index(self._legs, index_dimension(self.index.levels()))
        self.summary.replace(summarize_discounts(price_legs(legs, self._rules)))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process_batch)
