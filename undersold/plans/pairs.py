"""Build pairs of consecutive sales at the same address, regardless of sale category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, try_divide

from undersold.functions.pricing import discount, indexed_price, positive_index_ratio
from undersold.plans.eligibility import above_price_floor
from undersold.plans.enrich import Market
from undersold.rules import DEFAULT_RULES, Rules

PAIR_COLUMNS = (
    "transaction_id",
    "transaction_id_lag",
    "full_address",
    "region",
    "district",
    "property_type",
    "transfer_date",
    "transfer_date_lag",
    "ppd_category",
    "ppd_category_lag",
    "price",
    "price_lag",
    "months_since_last_sale",
    "log_return",
    "hpi_ratio",
    "discount",
)

PAIR_SUFFIXES = ("", "_lag")


def sale_pairs(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter a linked history to the later sale of each pair and add the pair's ``log_return``.

    Both sales must have a date and a price above the floor, and their transaction IDs must differ.
    """
    return history.filter(
        (col("transaction_id") != col("transaction_id_lag"))
        & col("transfer_date").isNotNull()
        & col("transfer_date_lag").isNotNull()
        & above_price_floor(rules.price_floor)
        & (col("price_lag") > rules.price_floor)
    ).withColumn("log_return", log(try_divide("price", "price_lag")))


def index_pairs(
    pairs: DataFrame, market: Market, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each pair's ``region``, ``hpi_ratio`` and ``discount`` to the index-adjusted price."""
    ratio = positive_index_ratio(col("hpi"), col("hpi_lag"))
    expected_price = indexed_price(col("price_lag"), ratio)
    return market.join(pairs, rules, PAIR_SUFFIXES).withColumns(
        {"hpi_ratio": ratio, "discount": discount(expected_price, col("price"))}
    )
