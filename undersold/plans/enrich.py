"""Enrich sales with their region and applicable index level.

The lookup and index are validated first, so a duplicate join key fails the job instead of
duplicating sales. A row can describe multiple sales, such as a resale and its ``_lag``;
``suffixes`` selects which ones to enrich.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, struct

from undersold.functions.dates import month_key
from undersold.functions.pricing import HEADLINE_SERIES, INDEX_SERIES, pick_index_series
from undersold.functions.text import (
    postcode_letters,
    postcode_prefix,
    region_or_unknown,
)
from undersold.operators.frames import require_columns
from undersold.operators.joins import Dimension
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import run_concurrently

INDEX_KEY = ("region", "index_month")
INDEX_COLUMNS = (*INDEX_KEY, *INDEX_SERIES)
LOOKUP_COLUMNS = ("postcode_area", "country")


class Market(NamedTuple):
    """Price index and postcode dimensions, validated once and reused across joins."""

    levels: Dimension
    areas: Dimension

    @classmethod
    def checked(cls, index: DataFrame, lookup: DataFrame) -> "Market":
        """Validate both tables; raise ``DuplicateKeyError`` on a duplicate region-month or area."""
        validators = (lambda: index_dimension(index), lambda: area_dimension(lookup))
        return cls(*run_concurrently(index.sparkSession, *validators))

    def join(
        self,
        sales: DataFrame,
        rules: Rules = DEFAULT_RULES,
        suffixes: Sequence[str] = ("",),
    ) -> DataFrame:
        """Add each sale's region and then its index level."""
        with_region = join_postcode_area(sales, self.areas, rules, suffixes)
        return join_monthly_index(with_region, self.levels, suffixes)

    def index_rows(self) -> DataFrame:
        """Return the index as a flat DataFrame."""
        return self.levels.table.select("_region", "_month", "_levels.*").toDF(
            *INDEX_COLUMNS
        )


def area_dimension(lookup: DataFrame) -> Dimension:
    """Build a lowercased ``postcode_area``-to-``country`` dimension, rejecting duplicate keys."""
    require_columns(lookup, LOOKUP_COLUMNS, "postcode lookup")
    areas = lookup.select(*(lower(name).alias(name) for name in LOOKUP_COLUMNS))
    return Dimension.validated(areas, ["postcode_area"], "postcode lookup")


def index_dimension(index: DataFrame) -> Dimension:
    """Build a ``_levels`` dimension keyed by ``_region`` and ``_month``, rejecting duplicates."""
    require_columns(index, INDEX_COLUMNS, "price index")
    levels = index.select(
        col("region").alias("_region"),
        month_key(col("index_month")).alias("_month"),
        struct(*INDEX_SERIES).alias("_levels"),
    )
    return Dimension.validated(levels, ["_region", "_month"], "price index")


def join_postcode_area(
    sales: DataFrame,
    areas: Dimension,
    rules: Rules = DEFAULT_RULES,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Add each cleaned sale's postcode ``prefix`` and ``region`` (``unknown`` if unmatched)."""
    extract_prefix = (
        postcode_letters if rules.area_match == "letters" else postcode_prefix
    )
    for suffix in suffixes:
        keyed = sales.withColumn(
            "postcode_area", extract_prefix(col(f"postcode{suffix}"))
        )
        sales = areas.join(keyed).select(
            *sales.columns,
            col("postcode_area").alias(f"prefix{suffix}"),
            region_or_unknown(col("country")).alias(f"region{suffix}"),
        )
    return sales


def join_monthly_index(
    sales: DataFrame, levels: Dimension, suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Add ``hpi``, the index level for each sale's series, region and calendar month.

    ``is_indexed`` indicates whether the index has a row for that region and month. A missing
    level stays null, with no fallback to another month or series.
    """
    for suffix in suffixes:
        join_keys = {
            "_region": col(f"region{suffix}"),
            "_month": month_key(col(f"transfer_date{suffix}")),
        }
        matched_levels = col("_levels")
        level = pick_index_series(
            col(f"new_build{suffix}"),
            col(f"property_type{suffix}"),
            matched_levels.getField,
        )
        sales = (
            levels.join(sales.withColumns(join_keys), costly=True)
            .withColumns(
                {
                    f"hpi{suffix}": level,
                    f"is_indexed{suffix}": matched_levels.isNotNull(),
                }
            )
            .drop(*join_keys, "_levels")
        )
    return sales


def list_sales_by_index_month(sales: DataFrame, market: Market) -> DataFrame:
    """List each index month's sales with their index levels, including months with no sales.

    A left outer join from the index would shuffle all sales by region and month. To avoid that,
    join the sales to the index and then union in the unmatched months.
    """
    with_region = join_postcode_area(sales, market.areas).withColumn(
        "index_month", month_key(col("transfer_date"))
    )
    series = pick_index_series(col("new_build"), col("property_type"), lit)
    with_sales = (
        join_monthly_index(with_region, market.levels)
        .filter("is_indexed")
        .select(*INDEX_KEY, "transaction_id", "price", series.alias("series"), "hpi")
    )
    without_sales = (
        market.index_rows()
        .join(with_region.select(*INDEX_KEY).distinct(), list(INDEX_KEY), "left_anti")
        .select(*INDEX_KEY, lit(HEADLINE_SERIES).alias("series"), "hpi")
    )
    return with_sales.unionByName(without_sales, allowMissingColumns=True)
