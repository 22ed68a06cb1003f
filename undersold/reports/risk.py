"""Historical market drawdowns and forced sale stress tests based on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from undersold.functions.pricing import HEADLINE_SERIES
from undersold.operators.frames import named
from undersold.operators.joins import Dimension
from undersold.operators.running import with_exclusive_prefix_sums
from undersold.plans.discounts import positive_discounts
from undersold.plans.enrich import INDEX_KEY
from undersold.session import materialize

# An outcome counts as a loss only if it is more than this amount below the purchase price.
MIN_LOSS = 0.01


def find_drawdowns(index: DataFrame) -> DataFrame:
    """Find the maximum drawdown and recovery month for each region and index series.

    Every column except region and month is treated as a series, and only positive levels are used.
    Ties between drawdowns or peaks resolve to the earliest month. A series that never declines
    has null peak, trough and recovery months.
    """
    series_names = index.drop(*INDEX_KEY).columns
    levels_by_series = map_from_arrays(
        lit(series_names), array(*map(named, series_names))
    )
    level = col("level")
    month = col("index_month")
    levels = index.select(
        *INDEX_KEY, explode(levels_by_series).alias("series", "level")
    ).filter(level > 0)

    # Partition size is bounded by the number of months, so a regular window is safe.
    window = Window.partitionBy("region", "series")
    peak = min_by(struct(level, month), struct(-level, month)).over(
        window.orderBy(month)
    )
    drawdown = 1 - level / col("peak.level")
    max_drawdown = min_by(
        struct(drawdown.alias("fall"), month, "peak"), struct(-drawdown, month)
    )
    has_drawdown = col("worst.fall") > 0
    has_recovered = (month > col("worst.index_month")) & (
        level >= col("worst.peak.level")
    )
    return (
        levels.withColumn("peak", peak)
        .withColumn("worst", max_drawdown.over(window))
        .groupBy("region", "series")
        .agg(
            count("*").alias("month_count"),
            F.max("worst.fall").alias("max_fall"),
            F.min(when(has_drawdown, col("worst.peak.index_month"))).alias(
                "peak_month"
            ),
            F.min(when(has_drawdown, col("worst.index_month"))).alias("trough_month"),
            F.min(when(has_drawdown & has_recovered, month)).alias("recovery_month"),
        )
    )


def stress_forced_sales(
    homes: DataFrame, resales: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute the loss probability and expected loss of forced sales against purchase prices.

    Each valued home has one outcome per positive discount in its region, under two scenarios: its
    ``current`` value, and a ``downturn`` equal to the maximum drawdown of the region's headline
    index. Outcomes are not enumerated. Any discount above a home's break-even discount is a loss,
    so homes and discounts are sorted together, and prefix sums give each home the count and sum
    of the larger discounts.

    Args:
        homes: The output of ``value_properties``.
        resales: Priced resales. This DataFrame is read more than once.
        index: The monthly price index.
    """
    # Decimal sums are exact, so each region's offset row resets both running totals to zero.
    discounts = positive_discounts(resales).groupBy("region", "discount")
    decimal_discount = col("discount").cast("decimal(38, 16)")
    discounts = discounts.agg(
        count("*").alias("number"), F.sum(decimal_discount).alias("total")
    )
    regions = discounts.groupBy("region").agg(
        F.sum("number").alias("outcomes"), F.sum("total").alias("region_total")
    )
    drawdowns = find_drawdowns(index.select(*INDEX_KEY, HEADLINE_SERIES)).select(
        "region", "max_fall"
    )
    regions = Dimension.computed(regions.join(drawdowns, "region", "left"), ["region"])
    offset_rows = regions.table.select(
        "region",
        (-col("outcomes")).alias("number"),
        (-col("region_total")).alias("total"),
    )

    cases = _build_stress_cases(
        regions.join(homes.dropna(subset="market_value"), "inner", costly=True)
    )
    combined = cases.unionByName(discounts, True).unionByName(offset_rows, True)
    sort_keys = [
        "region",
        desc("discount"),
        "number",
        *cases.drop("region", "discount").columns,
    ]
    prefix_sums = with_exclusive_prefix_sums(
        materialize(combined),
        sort_keys,
        materialize,
        losses=col("number"),
        excess=col("total"),
    )

    home_count = col("home_count")
    loss_count = col("losses")
    value = col("value")
    expected_loss = (loss_count * (col("price") - value) + value * col("excess")) / col(
        "outcomes"
    )
    return (
        prefix_sums.dropna(subset="scenario")
        .groupBy("scenario", "region", "purchase_year", "market_fall")
        .agg(
            F.sum(home_count).alias("home_count"),
            F.sum(home_count * col("price").cast("double")).alias("purchase_value"),
            (
                F.sum(home_count * (loss_count / col("outcomes"))) / F.sum(home_count)
            ).alias("loss_probability"),
            F.sum(home_count * expected_loss).alias("expected_loss"),
        )
        .withColumn("loss_rate", col("expected_loss") / col("purchase_value"))
    )


def _build_stress_cases(homes: DataFrame) -> DataFrame:
    """Group equivalent homes and compute ``value`` and break-even ``discount`` per scenario."""
    drawdown_by_scenario = create_map(
        lit("current"), lit(0.0), lit("downturn"), coalesce("max_fall", lit(0.0))
    )
    group_keys = ["region", "outcomes", "max_fall", "price", "market_value"]
    return (
        homes.groupBy(*group_keys, year("transfer_date").alias("purchase_year"))
        .agg(count("*").alias("home_count"))
        .select("*", explode(drawdown_by_scenario).alias("scenario", "market_fall"))
        .withColumn("value", col("market_value") * (1 - col("market_fall")))
        .withColumn("discount", 1 - try_divide(col("price") - MIN_LOSS, "value"))
        .drop("max_fall")
    )
