"""Control analyses for the methodology, using all sale pairs, not only possibly forced ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, sqrt, try_divide, when

from undersold.functions.dates import whole_years
from undersold.functions.pricing import discount, indexed_price
from undersold.operators.percentiles import aggregate_with_percentiles
from undersold.operators.windows import lag_after_filter
from undersold.plans.eligibility import (
    held_longer_than,
    is_forced,
    is_ordinary,
    is_resale_leg,
    sold_since,
)
from undersold.plans.sales import ADDRESS_KEY, HISTORY_ORDER
from undersold.rules import DEFAULT_RULES, Rules


def compare_transitions(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize discounts by region and by the categories of both sales.

    Ordinary resales also vary around the index, so filtering to positive discounts gives them an
    apparent discount too. ``excess_discount`` is a transition's discount above that baseline.
    """
    group_keys = ["region", "ppd_category_lag", "ppd_category"]
    eligible_pairs = pairs.filter(
        col("discount").isNotNull()
        & held_longer_than(rules.min_months)
        & sold_since(rules.forced_since)
        & (is_ordinary() | is_forced())
        & (is_ordinary("_lag") | is_forced("_lag"))
    )
    is_positive = col("discount") > 0
    transitions = aggregate_with_percentiles(
        eligible_pairs.select(*group_keys, "discount"),
        group_keys,
        "discount",
        {"median_discount": 0.5},
        [
            count("*").alias("pair_count"),
            avg(is_positive.cast("double")).alias("positive_share"),
            avg(when(is_positive, col("discount"))).alias("positive_discount"),
        ],
    )
    mean_discount = col("positive_discount")
    baseline = F.max(when(is_ordinary() & is_ordinary("_lag"), mean_discount))
    excess = mean_discount - baseline.over(Window.partitionBy("region"))
    return transitions.select(
        *group_keys, "pair_count", "median_discount", "positive_share", mean_discount
    ).withColumn("excess_discount", excess)


def backtest_index(pairs: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Measure the log error of predicting ordinary resales from index-adjusted previous prices."""
    ordinary_pairs = pairs.filter(
        is_ordinary() & is_ordinary("_lag") & col("hpi_ratio").isNotNull()
    )
    error = col("log_return") - log("hpi_ratio")
    error_counts = ordinary_pairs.groupBy(
        "region",
        whole_years(col("months_since_last_sale")).alias("years_held"),
        F.abs(error).alias("size"),
    ).agg(count("*").alias("n"), F.sum(error).alias("signed_total"))

    abs_error = col("size")
    n = col("n")
    pair_count = F.sum("n")
    group_keys = ["region", "years_held"]
    return aggregate_with_percentiles(
        error_counts,
        group_keys,
        "size",
        {"median_abs_error": 0.5},
        [
            pair_count.alias("pair_count"),
            (F.sum("signed_total") / pair_count).alias("bias"),
            sqrt(F.sum(n * abs_error * abs_error) / pair_count).alias("rmse"),
            (F.sum(when(abs_error <= tolerance, n).otherwise(0)) / pair_count).alias(
                "close_share"
            ),
        ],
        weight="n",
    ).select(
        *group_keys, "pair_count", "bias", "rmse", "median_abs_error", "close_share"
    )


def trace_recovery(pairs: DataFrame) -> DataFrame:
    """Measure the price recovery after each possibly forced sale between two ordinary sales.

    ``buyer_gain`` is the buyer's excess return over the market. ``remaining_discount`` is the
    next sale's discount to the first sale's price, index-adjusted across both holding periods.
    """
    is_exit = is_ordinary() & is_forced("_lag")
    lag_columns = {
        "forced_id": "transaction_id",
        "forced_region": "region",
        "forced_discount": "discount",
        "first_price": "price_lag",
        "first_ratio": "hpi_ratio",
    }
    eligible_pairs = pairs.filter(
        col("hpi_ratio").isNotNull() & (is_resale_leg() | is_exit)
    )
    exits = lag_after_filter(
        eligible_pairs, ADDRESS_KEY, HISTORY_ORDER, lag_columns, keep=is_exit
    )

    price, ratio = col("price"), col("hpi_ratio")
    expected_price = indexed_price(
        indexed_price(col("first_price"), col("first_ratio")), ratio
    )
    return exits.filter(col("forced_id") == col("transaction_id_lag")).select(
        col("forced_id").alias("transaction_id"),
        col("forced_region").alias("region"),
        col("forced_discount").alias("discount"),
        col("transaction_id").alias("next_transaction_id"),
        col("months_since_last_sale").alias("months_to_next"),
        price.alias("next_price"),
        (try_divide(price, indexed_price(col("price_lag"), ratio)) - 1).alias(
            "buyer_gain"
        ),
        discount(expected_price, price).alias("remaining_discount"),
    )
