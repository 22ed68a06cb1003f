"""Eligibility filters for the legs of ordinary-then-forced sale pairs.

Apply these predicates only after linking histories: an excluded sale is still the previous or
next sale of its neighbours. A predicate that evaluates to null is treated as false.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from undersold.operators.screens import KeyScreen
from undersold.plans.sales import ADDRESS_KEY, PRICING_COLUMNS, link_history
from undersold.rules import DEFAULT_RULES, FORCED, ORDINARY, Rules


def is_ordinary(suffix: str = "") -> Column:
    """Check whether the sale, or the neighbour selected by ``suffix``, is ordinary."""
    return col(f"ppd_category{suffix}") == ORDINARY


def is_forced(suffix: str = "") -> Column:
    """Check whether the sale, or the neighbour selected by ``suffix``, is possibly forced."""
    return col(f"ppd_category{suffix}") == FORCED


def is_resale_leg() -> Column:
    """Check whether the sale is possibly forced and directly follows an ordinary sale."""
    return is_forced() & is_ordinary("_lag")


def in_transition_pair() -> Column:
    """Check whether the sale is either leg of a consecutive ordinary-then-possibly-forced pair."""
    return (is_ordinary() & is_forced("_lead")) | is_resale_leg()


def above_price_floor(floor: int | Column) -> Column:
    """Check whether the sale's own price is strictly greater than ``floor``."""
    return col("price") > floor


def sold_since(start_date: date) -> Column:
    """Check whether the transfer date is on or after ``start_date``."""
    return col("transfer_date") >= lit(start_date)


def has_indexed_type(excluded_type: str) -> Column:
    """Check whether the property type is non-null and differs from ``excluded_type``."""
    return col("property_type") != excluded_type


def held_longer_than(months: int | Column) -> Column:
    """Check whether the number of whole months since the previous sale exceeds ``months``."""
    return col("months_since_last_sale") > months


def eligibility_predicates(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the predicates that a leg must satisfy, keyed by name, in reporting order.

    The postcode is part of the address key, so the first predicate also requires a postcode.
    """
    return {
        "address": col("full_address").isNotNull(),
        "repeat": col("no_of_times_sold") >= rules.min_sales,
        "pair": in_transition_pair(),
        "price": above_price_floor(rules.price_floor),
        "start": is_ordinary() | sold_since(rules.forced_since),
        "type": has_indexed_type(rules.excluded_type),
        "holding": is_ordinary() | held_longer_than(rules.min_months),
    }


def is_eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Combine ``eligibility_predicates`` with AND. Each leg of a pair is evaluated separately."""
    predicates = eligibility_predicates(rules)
    # Skip redundant checks: a pair already implies an address and at least two sales.
    del predicates["address"]
    if not rules.needs_sale_count:
        del predicates["repeat"]
    return reduce(operator.and_, predicates.values())


def eligible_legs(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter a linked history to the rows that satisfy all ``eligibility_predicates``."""
    return history.filter(is_eligible(rules))


def prefilter_histories(
    sales: DataFrame, keys: Sequence[str] = ADDRESS_KEY, among: DataFrame | None = None
) -> DataFrame:
    """Filter out most addresses that have no possibly forced sale and therefore no eligible leg.

    The remaining histories are complete. ``sales`` is scanned twice unless ``among`` supplies a
    cheaper source for the forced sales, which must contain all of them.
    """
    forced_sales = (sales if among is None else among).filter(is_forced())
    return KeyScreen.of(forced_sales, keys).passing(sales)


def select_pricing_legs(
    sales: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = ADDRESS_KEY
) -> DataFrame:
    """Select eligible legs from cleaned sales, computing only what pricing needs.

    The input is pruned to ``PRICING_COLUMNS`` and ``keys``. Only resales are guaranteed to be
    linked to their previous sale.
    """
    projected = sales.select(*dict.fromkeys([*PRICING_COLUMNS, *keys]))
    looks_ahead = None if rules.needs_sale_count else is_ordinary()
    return eligible_legs(
        link_history(projected, keys, looks_ahead, addressed_only=True), rules
    )
