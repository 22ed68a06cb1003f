"""Discounts under alternative thresholds and against benchmarks other than the national index."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, lower, sequence, when

from undersold.functions.dates import month_number
from undersold.functions.pricing import discount, indexed_price, positive_index_ratio
from undersold.operators.joins import Dimension
from undersold.operators.percentiles import aggregate_with_percentiles
from undersold.plans.discounts import price_legs, summarize_discounts
from undersold.plans.eligibility import (
    above_price_floor,
    has_indexed_type,
    held_longer_than,
    is_forced,
    is_ordinary,
    select_pricing_legs,
    sold_since,
)
from undersold.plans.enrich import Market, index_dimension, join_monthly_index
from undersold.plans.pairs import PAIR_SUFFIXES
from undersold.plans.sales import ADDRESS_KEY, deduplicate_sales
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import materialize


def rule_sensitivity(
    sales: DataFrame,
    market: Market,
    price_floors: Sequence[int] = (1_000, 10_000, 50_000),
    min_months: Sequence[int] = (6, 12, 24),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute regional mean discounts for each price floor and minimum holding period combination.

    Sale histories are linked once. Only legs that pass the least restrictive combination are then
    exploded per scenario, since the leg that supplies a resale's previous index level can differ.
    """
    scenario_keys = ["price_floor", "min_months"]
    loosest_rules = replace(
        rules, price_floor=min(price_floors), min_months=min(min_months)
    )
    legs = (
        market.join(select_pricing_legs(sales, loosest_rules), rules)
        .withColumn(
            "price_floor", explode(lit(sorted(set(price_floors))).cast("array<long>"))
        )
        .withColumn("min_months", explode(lit(sorted(set(min_months)))))
        .filter(above_price_floor(col("price_floor")))
        .filter(is_ordinary() | held_longer_than(col("min_months")))
    )
    resales = price_legs(legs, rules, keys=[*ADDRESS_KEY, *scenario_keys])
    return summarize_discounts(resales, by=[*scenario_keys, "region"]).drop(
        "discount_conservative"
    )


def reprice_by_district(resales: DataFrame, district_index: DataFrame) -> DataFrame:
    """Recompute each resale's discount with its district index, if that covers both sale months.

    ``basis`` records whether the ``district`` index or the ``nation`` fallback was used.
    """
    local_region = F.replace("district", lit(" "), lit("-"))
    district_resales = resales.filter(col("discount").isNotNull()).withColumns(
        {"region": local_region, "region_lag": local_region}
    )
    ratio = positive_index_ratio(col("hpi"), col("hpi_lag"))
    expected_price = coalesce(indexed_price(col("price_lag"), ratio), "expected_price")
    return join_monthly_index(
        district_resales, index_dimension(district_index), PAIR_SUFFIXES
    ).select(
        "transaction_id",
        col("region").alias("local_region"),
        when(ratio.isNotNull(), "district").otherwise("nation").alias("basis"),
        expected_price.alias("expected_price"),
        discount(expected_price, col("price")).alias("discount"),
        col("discount").alias("national_discount"),
    )


def discount_to_comparables(
    sales: DataFrame, lookback_months: int = 12, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each possibly forced sale's discount to the median price of its comparables.

    Comparables are recent ordinary sales of the same town and property type. The median is
    computed once per town, type and month from counts per price, which avoids a sales self-join.
    """
    market_keys = ["town", "property_type", "month"]
    month = month_number(col("transfer_date"))
    first_month = month_number(lit(rules.forced_since))
    is_target = is_forced() & sold_since(rules.forced_since)
    is_comparable = is_ordinary() & (month >= first_month - lookback_months)
    eligible = sales.filter(
        (is_target | is_comparable)
        & above_price_floor(rules.price_floor)
        & has_indexed_type(rules.excluded_type)
        & (col("town_city") != "")
    ).withColumns({"town": lower("town_city"), "month": month})
    eligible = materialize(
        deduplicate_sales(eligible, *market_keys, "price", "ppd_category")
    )

    target_months = sequence(col("month") + 1, col("month") + lookback_months)
    price_counts = (
        eligible.filter(is_ordinary())
        .withColumn("month", explode(target_months))
        .groupBy(*market_keys, "price")
        .count()
    )
    targets = eligible.filter(is_forced())
    target_markets = Dimension.computed(
        targets.select(*market_keys).distinct(), market_keys
    )
    medians = aggregate_with_percentiles(
        target_markets.join(price_counts, "left_semi"),
        market_keys,
        "price",
        {"comparable_price": 0.5},
        [F.sum("count").alias("comparable_count")],
        weight="count",
    )
    return (
        Dimension.computed(medians, market_keys)
        .join(targets)
        .select(
            "transaction_id",
            "price",
            coalesce("comparable_count", lit(0)).alias("comparable_count"),
            "comparable_price",
            discount(col("comparable_price"), col("price")).alias("discount"),
        )
    )
