"""Compute forced sale discounts by comparing resale prices with index-adjusted previous prices."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    lit,
    lower,
    sort_array,
    struct,
)

from undersold.functions.pricing import (
    conservative_discount,
    discount,
    index_ratio,
    indexed_price,
)
from undersold.operators.frames import named, require_columns, disambiguate_names
from undersold.operators.joins import Dimension
from undersold.operators.windows import SLICE, lag_after_filter
from undersold.plans.eligibility import (
    eligible_legs,
    is_resale_leg,
    select_pricing_legs,
)
from undersold.plans.enrich import LOOKUP_COLUMNS, Market
from undersold.plans.sales import (
    ADDRESS_KEY,
    HISTORY_COLUMNS,
    HISTORY_ORDER,
    PRICING_COLUMNS,
    clean_sales,
    link_history,
)
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import stage

# Columns to retain for region-enriched legs, before and after the index join.
LEG_COLUMNS = (
    "transaction_id",
    "transaction_id_lag",
    "full_address",
    "region",
    "transfer_date",
    "ppd_category",
    "ppd_category_lag",
    "price",
    "price_lag",
    "property_type",
    "new_build",
    SLICE,
)
INDEXED_LEG_COLUMNS = (*LEG_COLUMNS, "hpi", "is_indexed")

DETAIL_COLUMNS = (
    "transaction_id",
    "region",
    "full_address",
    "postcode",
    "district",
    "property_type",
    "tenure",
    "new_build",
    "transfer_date",
    "price",
    "transfer_date_lag",
    "price_lag",
    "months_since_last_sale",
    "hpi",
    "hpi_lag",
    "hpi_ratio",
    "expected_price",
    "discount",
    "discount_conservative",
)

# Metadata key that stores a detail column's original name in the lookup table.
_LOOKUP_HEADER = "lookup_header"


class Discounts(NamedTuple):
    """Per-resale discounts and the mean positive discount per region."""

    detail: DataFrame
    summary: DataFrame

    @classmethod
    def of(cls, resales: DataFrame, extra_columns: Sequence[str] = ()) -> "Discounts":
        """Build the lazy detail and summary DataFrames from priced resales."""
        detail = resales.select(
            *map(named, dict.fromkeys([*DETAIL_COLUMNS, *extra_columns]))
        )
        return cls(detail, summarize_discounts(detail).drop("resale_count"))


def prepare_sales(raw_sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean raw sales, link their histories and keep the eligible legs, with all their columns."""
    sales = clean_sales(raw_sales)
    legs = eligible_legs(link_history(sales, addressed_only=True), rules)
    return legs.select(*sales.columns, *HISTORY_COLUMNS, "transaction_id_lag")


def compute_discounts(
    legs: DataFrame, index: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> Discounts:
    """Compute discounts from prepared sales, a monthly index and a postcode lookup.

    The detail comes from ``build_resale_details`` and is staged so that it is computed only once.

    Raises:
        DuplicateKeyError: If the lookup has a duplicate area or the index a duplicate region-month.
    """
    detail = stage(build_resale_details(legs, index, lookup, rules), "discounts")
    return Discounts.of(detail, detail.columns)


def build_resale_details(
    legs: DataFrame, index: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return priced resales with all leg columns and the lookup columns for their postcode area.

    Lookup columns get a numeric suffix if their names collide with existing columns.
    """
    history_columns = [
        "transfer_date_lag",
        "ppd_category_lag",
        "price_lag",
        "months_since_last_sale",
    ]
    if rules.strict_pairs:
        history_columns.append("transaction_id_lag")
    require_columns(legs, [*PRICING_COLUMNS, *history_columns], "prepared sales")
    market = Market.checked(index, lookup)
    legs = stage(legs.drop(SLICE), "legs")
    enriched = market.join(legs, rules).withColumn("postcode_area", col("prefix"))
    detail = Discounts.of(
        price_legs(enriched, rules), [*legs.columns, "postcode_area"]
    ).detail

    headers = lookup.drop(*LOOKUP_COLUMNS).columns
    if not headers:
        return detail
    names = disambiguate_names(headers, taken=detail.columns)
    attributes = struct(
        *(named(header).alias(name) for header, name in zip(headers, names))
    )
    areas = lookup.select(
        lower("postcode_area").alias("postcode_area"), attributes.alias("_cells")
    )
    extra_columns = [
        col("_cells")[name].alias(name, metadata={_LOOKUP_HEADER: header})
        for header, name in zip(headers, names)
    ]
    joined = Dimension.measured(areas, ["postcode_area"]).join(detail, costly=True)
    return joined.select(*map(named, detail.columns), *extra_columns)


def area_attributes(detail: DataFrame) -> Column:
    """Return non-null lookup attributes of ``build_resale_details`` as sorted ``header=value``."""
    entries = [
        concat(
            lit(f"{field.metadata[_LOOKUP_HEADER]}="), named(field.name).cast("string")
        )
        for field in detail.schema
        if _LOOKUP_HEADER in field.metadata
    ]
    return sort_array(array_compact(array(*entries))).cast("array<string>")


def price_resales(
    sales: DataFrame,
    market: Market,
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = ADDRESS_KEY,
) -> DataFrame:
    """Select and price the resales in cleaned sales. See ``link_history`` for ``keys``."""
    return price_legs(
        market.join(select_pricing_legs(sales, rules, keys), rules), rules, keys
    )


def price_legs(
    legs: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = ADDRESS_KEY
) -> DataFrame:
    """Return one row per priced resale, given eligible legs joined to their index levels.

    The previous price comes from the address's previous *sale*, but the previous level comes from
    its previous remaining *leg*, identified by ``index_source_id`` and ``index_source_date``.
    The two differ when the previous sale was excluded; ``rules.strict_pairs`` drops those resales.
    """
    lag_columns = {
        "hpi_lag": "hpi",
        "index_source_id": "transaction_id",
        "index_source_date": "transfer_date",
    }
    resales = lag_after_filter(
        legs.filter("is_indexed"),
        keys,
        HISTORY_ORDER,
        lag_columns,
        keep=is_resale_leg(),
    )
    return with_discounts(resales, rules)


def with_discounts(resales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Price the resale legs that have both index levels. Requires ``hpi_lag`` and its source."""
    if rules.strict_pairs:
        resales = resales.filter(col("index_source_id") == col("transaction_id_lag"))

    ratio = index_ratio(col("hpi"), col("hpi_lag"))
    expected_price = indexed_price(col("price_lag"), ratio)
    price = col("price")
    return resales.filter(ratio.isNotNull()).withColumns(
        {
            "hpi_ratio": ratio,
            "expected_price": expected_price,
            "discount": discount(expected_price, price),
            "discount_conservative": conservative_discount(
                expected_price, price, rules
            ),
        }
    )


def positive_discounts(resales: DataFrame) -> DataFrame:
    """Filter to resales below their expected price. The rest are assumed not to be forced."""
    return resales.filter(col("discount") > 0)


def discount_aggregates() -> list[Column]:
    """Return aggregate expressions for the resale count and both unweighted mean discounts."""
    return [
        count("*").alias("resale_count"),
        avg("discount").alias("discount"),
        avg("discount_conservative").alias("discount_conservative"),
    ]


def summarize_discounts(
    resales: DataFrame, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Compute ``discount_aggregates`` over positive discounts, omitting groups that have none."""
    return positive_discounts(resales).groupBy(*by).agg(*discount_aggregates())
