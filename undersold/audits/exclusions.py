"""Audits of the filters that exclude sales from the published mean discount.

``history`` arguments hold all sales, enriched with adjacent sales, region and index level.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from undersold.functions.dates import month_key
from undersold.functions.pricing import pick_index_series
from undersold.functions.text import UNKNOWN_REGION
from undersold.plans.discounts import INDEXED_LEG_COLUMNS, price_legs
from undersold.plans.eligibility import (
    is_eligible,
    is_forced,
    is_ordinary,
    eligibility_predicates,
    select_pricing_legs,
)
from undersold.plans.enrich import Market
from undersold.plans.sales import is_first_occurrence
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import materialize


def count_exclusions(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the sales removed and remaining at each successive filter stage."""
    checks = [*eligibility_predicates(rules).items(), ("indexed", col("is_indexed"))]
    stages = ["all", *(name for name, _ in checks), "resale", "positive"]
    num_passed = _first_failure(
        {i: check for i, (_, check) in enumerate(checks)}, len(checks)
    )

    # Only eligible, indexed legs are needed downstream; other sales keep just their pass count.
    leg = when(col("passed") == len(checks), struct(*INDEXED_LEG_COLUMNS))
    checked_sales = materialize(
        history.withColumn("passed", num_passed).select("passed", leg.alias("leg"))
    )
    resales = price_legs(
        checked_sales.filter(col("leg").isNotNull()).select("leg.*"), rules
    )

    outcomes = checked_sales.select("passed").unionByName(
        resales.select("hpi_ratio", "discount"), allowMissingColumns=True
    )
    remaining_counts = array(
        *(count_if(col("passed") >= i) for i in range(len(checks) + 1)),
        count("hpi_ratio"),
        count_if(col("discount") > 0),
    )
    previous_count = coalesce(get("counts", col("stage_no") - 1), "remaining")
    return (
        outcomes.agg(remaining_counts.alias("counts"))
        .select("counts", posexplode("counts").alias("stage_no", "remaining"))
        .select(
            "stage_no",
            get(lit(stages), "stage_no").alias("stage"),
            "remaining",
            (previous_count - col("remaining")).alias("removed"),
        )
    )


def explain_exclusions(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each category B transaction's ``outcome``: an exclusion reason or ``counted``."""
    checks = eligibility_predicates(rules)
    leg_outcome = _first_failure(
        {
            "no_address": checks["address"],
            "no_ordinary_previous": checks["pair"],
            "too_few_sales": checks["repeat"],
            "price": checks["price"],
            "too_early": checks["start"],
            "type": checks["type"],
            "held_briefly": checks["holding"],
            "no_region": col("region") != UNKNOWN_REGION,
            "no_index_month": col("is_indexed"),
        }
    )
    is_leg = is_eligible(rules)
    checked_sales = materialize(
        history.filter(is_forced() | is_leg).select(
            *INDEXED_LEG_COLUMNS, is_leg.alias("is_leg"), leg_outcome.alias("outcome")
        )
    )
    discounts = price_legs(checked_sales.filter("is_leg"), rules).select(
        "transaction_id", "discount"
    )
    resale_outcome = _first_failure(
        {
            "no_discount": col("discount").isNotNull(),
            "not_positive": col("discount") > 0,
        },
        "counted",
    )
    # Also deduplicate by ID: sales without an address have no previous sale to compare against.
    return (
        checked_sales.filter(is_forced() & is_first_occurrence())
        .select("transaction_id", "region", "transfer_date", "outcome")
        .dropDuplicates(["transaction_id"])
        .join(discounts, "transaction_id", "left")
        .withColumn("outcome", coalesce("outcome", resale_outcome))
        .drop("discount")
    )


def find_index_gaps(
    sales: DataFrame, market: Market, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the regions, months and series where eligible legs have no usable index level."""
    gaps = (
        market.join(select_pricing_legs(sales, rules), rules)
        .filter(col("transfer_date").isNotNull() & (coalesce("hpi", lit(0.0)) == 0))
        .groupBy(
            "region",
            month_key(col("transfer_date")).alias("sale_month"),
            pick_index_series(col("new_build"), col("property_type"), lit).alias(
                "series"
            ),
            "is_indexed",
            "hpi",
        )
        .agg(
            count_if(is_ordinary()).alias("a_legs"),
            count_if(is_forced()).alias("b_legs"),
        )
    )
    reason = _first_failure(
        {
            "no_region": col("has_region"),
            "no_month": col("is_indexed"),
            "null_level": col("hpi").isNotNull(),
        },
        "zero_level",
    )
    regions = (
        market.index_rows().select("region", lit(True).alias("has_region")).distinct()
    )
    return gaps.join(regions, "region", "left").select(
        "region", "sale_month", "series", reason.alias("reason"), "a_legs", "b_legs"
    )


def find_mismatched_lags(resales: DataFrame) -> DataFrame:
    """Find resales whose previous price and previous index level come from different sales."""
    return resales.filter(col("transaction_id_lag") != col("index_source_id")).select(
        "transaction_id",
        "region",
        col("transaction_id_lag").alias("price_source_id"),
        col("transfer_date_lag").alias("price_source_date"),
        "index_source_id",
        "index_source_date",
        "discount",
    )


def _first_failure(
    checks: Mapping[str | int, Column], default: str | int | None = None
) -> Column:
    """Return the label of the first check that is false or null, or ``default`` if all pass."""
    failures = [when(~check.eqNullSafe(True), label) for label, check in checks.items()]
    return coalesce(*failures, lit(default))
