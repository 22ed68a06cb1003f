"""Access to the input tables and the pipeline stages shared by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from undersold.operators.joins import Dimension
from undersold.plans.discounts import price_resales
from undersold.plans.enrich import (
    Market,
    area_dimension,
    index_dimension,
    join_postcode_area,
)
from undersold.plans.pairs import index_pairs, sale_pairs
from undersold.plans.sales import (
    PAIRING_COLUMNS,
    PRICING_COLUMNS,
    clean_sales,
    link_history,
    link_previous_sale,
)
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import run_concurrently
from undersold.sources.tables import read_table


@dataclass
class InputTables:
    """The input tables in ``folder``, loaded on demand."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales register."""
        return clean_sales(self.table("price_paid"))

    @cached_property
    def areas(self) -> Dimension:
        """The stored list of postcode areas, checked."""
        return area_dimension(self.table("postcode_areas"))

    @cached_property
    def market(self) -> Market:
        """The monthly index stored by an earlier run and the postcode areas, both validated."""
        loaders = (
            lambda: index_dimension(self.table("hpi_monthly")),
            lambda: self.areas,
        )
        return Market(*run_concurrently(self.spark, *loaders))

    def located_sales(self) -> DataFrame:
        """Return every sale with its region."""
        return join_postcode_area(self.sales, self.areas)

    def indexed_history(self) -> DataFrame:
        """Return every sale with its previous and next sale, region and index level."""
        return self.market.join(link_history(self.sales.select(*PRICING_COLUMNS)))

    def resales(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return every possibly forced resale with its discount."""
        return price_resales(self.sales, self.market, rules)

    def pairs(self, *columns: str) -> DataFrame:
        """Return all consecutive sale pairs, including the extra ``columns`` for both sales."""
        return sale_pairs(
            link_previous_sale(self.sales.select(*PAIRING_COLUMNS, *columns))
        )

    def located_pairs(self, *columns: str) -> DataFrame:
        """Return ``pairs`` with the region of the later sale."""
        return join_postcode_area(self.pairs("postcode", *columns), self.areas)

    def indexed_pairs(self) -> DataFrame:
        """Return all consecutive sale pairs with their discount to the index-adjusted price."""
        pairs = self.pairs("postcode", "district", "property_type", "new_build")
        return index_pairs(pairs, self.market)
