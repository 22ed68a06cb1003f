"""Market-wide reports: volumes, prices, turnover and property valuations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    last_day,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    year,
)

from undersold.functions.dates import month_key, month_number
from undersold.functions.nulls import all_not_null
from undersold.functions.pricing import indexed_price, positive_index_ratio
from undersold.operators.frames import latest_per_key
from undersold.operators.joins import Dimension
from undersold.operators.percentiles import aggregate_with_percentiles
from undersold.plans.eligibility import above_price_floor, is_forced, is_ordinary
from undersold.plans.enrich import Market, join_monthly_index, join_postcode_area
from undersold.plans.price_index import STUDY_PERIOD
from undersold.plans.sales import ADDRESS_KEY, HISTORY_ORDER, deduplicate_sales
from undersold.rules import DEFAULT_RULES, Rules

PRICE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCHES_PER_MERGE = 1_000


def district_months(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each district's monthly volume, category b share, median price and YoY growth."""
    group_keys = ["district", "sale_month"]
    market_price = when(
        is_ordinary() & above_price_floor(rules.price_floor), col("price")
    )
    price_counts = (
        deduplicate_sales(
            sales.filter(all_not_null("district", "transfer_date")),
            "district",
            month_key(col("transfer_date")).alias("sale_month"),
            market_price.alias("price"),
            "ppd_category",
        )
        .groupBy(*group_keys, "price")
        .agg(count("*").alias("n"), count_if(is_forced()).alias("forced"))
    )
    monthly_stats = aggregate_with_percentiles(
        price_counts,
        group_keys,
        "price",
        {"median_price": 0.5},
        [
            F.sum("n").alias("sale_count"),
            (F.sum("forced") / F.sum("n")).alias("b_share"),
        ],
        weight="n",
    )
    district_window = Window.partitionBy("district").orderBy(
        month_number(col("sale_month"))
    )
    prior_median = F.max("median_price").over(district_window.rangeBetween(-12, -12))
    return monthly_stats.withColumn(
        "yearly_growth", try_divide("median_price", prior_median) - 1
    )


def estimate_price_percentiles(
    located_sales: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate price percentiles per region, year and category.

    The rank error is at most 2 / ``accuracy``. Each batch of input splits is first summarized as
    ``accuracy`` evenly spaced quantiles, so that no task receives a sketch from every split.
    """
    group_keys = ["region", "sale_year", "ppd_category"]
    price = col("price")
    batch = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    probabilities = ", ".join(f"{step / accuracy}D" for step in range(1, accuracy + 1))
    quantiles = percentile_approx(price, expr(f"array({probabilities})"), accuracy)
    price_window = Window.partitionBy(*group_keys).orderBy(price)
    cdf = F.sum("sales").over(price_window) / F.sum("sales").over(
        Window.partitionBy(*group_keys)
    )
    estimates = [
        F.min(when(col("share") >= probability, price)).alias(name)
        for name, probability in PRICE_PERCENTILES.items()
    ]
    return (
        located_sales.filter(all_not_null(price, "transfer_date"))
        .filter(is_ordinary() | is_forced())
        .withColumns({"sale_year": year("transfer_date"), "batch": batch})
        .groupBy(*group_keys, "batch")
        .agg(count("*").alias("sales"), quantiles.alias("prices"))
        .select(*group_keys, "sales", explode("prices").alias("price"))
        .withColumn("share", cdf)
        .groupBy(*group_keys)
        .agg((F.sum("sales") / accuracy).cast("long").alias("sale_count"), *estimates)
    )


def estimate_homes_sold(located_sales: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the yearly and cumulative count of distinct homes sold per region.

    Each year has one theta sketch, and the cumulative count uses their union. The estimates
    depend only on the set of addresses. They are exact up to 2 ** ``sketch_bits`` homes, and
    beyond that have a relative standard error of 2 ** (-``sketch_bits`` / 2).
    """
    # Merge the sketches in two stages, so that no task receives one from every input split.
    batch = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    yearly_sketches = (
        located_sales.filter(all_not_null("full_address", "transfer_date"))
        .withColumns({"sale_year": year("transfer_date"), "batch": batch})
        .groupBy("region", "sale_year", "batch")
        .agg(
            count("*").alias("sale_count"),
            theta_sketch_agg("full_address", sketch_bits).alias("homes"),
        )
        .groupBy("region", "sale_year")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            theta_union_agg("homes", sketch_bits).alias("homes"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy("sale_year")
    cumulative_sketch = theta_union_agg("homes", sketch_bits).over(cumulative_window)
    return yearly_sketches.withColumns(
        {
            "address_count": theta_sketch_estimate("homes"),
            "cumulative_address_count": theta_sketch_estimate(cumulative_sketch),
        }
    ).drop("homes")


def value_properties(
    sales: DataFrame,
    market: Market,
    summary: DataFrame,
    month: date = STUDY_PERIOD.end,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each home's market value and forced sale value as of ``month``.

    Market value is the latest ordinary sale price up to that month, index-adjusted with the home
    no longer treated as a new build. Forced value applies the region's discount from ``summary``.
    """
    sale_columns = ["full_address", "transaction_id", "transfer_date", "price"]
    eligible_sales = sales.filter(
        col("full_address").isNotNull()
        & is_ordinary()
        & above_price_floor(rules.price_floor)
        & (col("transfer_date") <= last_day(lit(month)))
    ).select(*sale_columns, "postcode", "property_type", "new_build")
    latest_sales = latest_per_key(eligible_sales, ADDRESS_KEY, HISTORY_ORDER)
    homes = join_postcode_area(latest_sales, market.areas, rules).withColumns(
        {
            "region_now": col("region"),
            "property_type_now": col("property_type"),
            "transfer_date_now": lit(month),
            "new_build_now": lit(False),
        }
    )
    value = indexed_price(
        col("price"), positive_index_ratio(col("hpi_now"), col("hpi"))
    )
    return (
        Dimension.computed(summary.select("region", "discount"), ["region"])
        .join(join_monthly_index(homes, market.levels, suffixes=("", "_now")))
        .select(
            *sale_columns,
            "region",
            value.alias("market_value"),
            (value * (1 - col("discount"))).alias("forced_value"),
        )
    )
