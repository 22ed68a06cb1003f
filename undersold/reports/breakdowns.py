"""Breakdowns of priced resales by segment, time, holding period, value and district."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    grouping_id,
    lead,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    when,
    year,
)

from undersold.functions.dates import whole_years
from undersold.operators.joins import Dimension
from undersold.operators.percentiles import aggregate_with_percentiles
from undersold.operators.windows import SplitWindow
from undersold.plans.discounts import discount_aggregates, positive_discounts
from undersold.session import materialize

SEGMENTS = ("region", "property_type", "tenure", "sale_year")
STRESS_PERCENTILES = {
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}


def segment_cube(resales: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Compute mean positive discounts for every subset of ``segments``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up segment, with the first segment
    as the most significant bit. It distinguishes a subtotal from a group with a null key.
    """
    means = (
        _with_sale_year(positive_discounts(resales))
        .cube(*segments)
        .agg(grouping_id().cast("int").alias("rolled_up"), *discount_aggregates())
    )
    return means.select("rolled_up", *means.drop("rolled_up").columns)


def quarterly_trend(resales: DataFrame, rolling_quarters: int = 4) -> DataFrame:
    """Compute each region's quarterly and rolling mean positive discount.

    Quarters with no resales are gap-filled between a region's first and last observed quarter.
    """
    start = col("quarter_start")
    quarterly_totals = (
        positive_discounts(resales)
        .groupBy("region", trunc("transfer_date", "quarter").alias("quarter_start"))
        .agg(F.count("*").alias("resale_count"), F.sum("discount").alias("total"))
    )
    region_window = Window.partitionBy("region").orderBy(start)
    gap_end = coalesce(add_months(lead(start).over(region_window), -3), start)
    is_observed = col("quarter") == start
    gap_filled = (
        quarterly_totals.withColumn("gap_end", gap_end)
        .withColumn(
            "quarter", explode(sequence(start, "gap_end", expr("interval 3 months")))
        )
        .select(
            "region",
            col("quarter").alias("quarter_start"),
            when(is_observed, col("resale_count")).otherwise(0).alias("resale_count"),
            when(is_observed, col("total")).alias("total"),
        )
    )
    rolling_window = region_window.rowsBetween(1 - rolling_quarters, Window.currentRow)
    rolling_count = F.sum("resale_count").over(rolling_window)
    return gap_filled.withColumns(
        {
            "discount": try_divide("total", "resale_count"),
            "rolling_count": rolling_count,
            "rolling_discount": try_divide(
                F.sum("total").over(rolling_window), rolling_count
            ),
        }
    ).drop("total")


def summarize_by_holding_period(resales: DataFrame) -> DataFrame:
    """Compute overall and positive-only mean discounts by region and years held."""
    positive_discount = when(col("discount") > 0, col("discount"))
    return (
        resales.filter(col("discount").isNotNull())
        .groupBy(
            "region", whole_years(col("months_since_last_sale")).alias("years_held")
        )
        .agg(
            F.count("*").alias("resale_count"),
            avg("discount").alias("mean_discount"),
            F.count(positive_discount).alias("positive_count"),
            avg(positive_discount).alias("positive_discount"),
            avg("hpi_ratio").alias("mean_hpi_ratio"),
        )
    )


def summarize_by_value_decile(resales: DataFrame) -> DataFrame:
    """Compute mean positive discounts by exact decile of expected price within each region."""
    sort_keys = ["expected_price", "transaction_id"]
    discounts = materialize(
        positive_discounts(resales).select("region", *sort_keys, "discount")
    )
    window = SplitWindow(discounts, ["region"], sort_keys)
    return (
        window.with_columns(
            {"number": window.running_count(), "n": window.group_count()}
        )
        .groupBy("region", expr("int(10 * (number - 1) div n + 1)").alias("decile"))
        .agg(
            F.count("*").alias("resale_count"),
            F.min("expected_price").alias("min_value"),
            F.max("expected_price").alias("max_value"),
            avg("discount").alias("discount"),
            try_divide(
                F.sum(col("discount") * col("expected_price")), F.sum("expected_price")
            ).alias("weighted_discount"),
        )
    )


def summarize_distribution(
    resales: DataFrame, by: Sequence[str] = ("region", "property_type")
) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of the positive discounts."""
    return aggregate_with_percentiles(
        positive_discounts(resales).select(*by, "discount"),
        by,
        "discount",
        STRESS_PERCENTILES,
        [
            F.count("*").alias("resale_count"),
            avg("discount").alias("mean_discount"),
            stddev_samp("discount").alias("sd_discount"),
        ],
    )


def rank_districts(resales: DataFrame) -> DataFrame:
    """Compute each district's mean positive discount, standard error and rank within its region.

    Means that are equal when rounded to nine decimal places share a rank.
    """
    count = F.count("*")
    district_stats = materialize(
        positive_discounts(resales)
        .groupBy("region", "district")
        .agg(
            count.alias("resale_count"),
            avg("discount").alias("discount"),
            (stddev_samp("discount") / sqrt(count)).alias("standard_error"),
        )
        .withColumn("standing", -F.round("discount", 9))
    )
    tie_counts = district_stats.groupBy("region", "standing").agg(count.alias("tied"))
    rank_window = SplitWindow(tie_counts, ["region"], ["standing"], weight="tied")
    rank = (rank_window.running_count() - col("tied") + 1).cast("int")
    ranks = rank_window.with_columns({"district_rank": rank})

    discount_sum = F.sum(col("discount") * col("resale_count"))
    region_means = district_stats.groupBy("region").agg(
        (discount_sum / F.sum("resale_count")).alias("region_discount")
    )
    ranked = Dimension.computed(ranks, ["region", "standing"]).join(district_stats)
    return (
        Dimension.computed(region_means, ["region"])
        .join(ranked)
        .select(
            *district_stats.drop("standing").columns, "region_discount", "district_rank"
        )
    )


def top_discounted_resales(resales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` resales with the largest discounts per region and year.

    Spark applies the row number limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("region", "sale_year").orderBy(
        desc("discount"), "transaction_id"
    )
    return (
        _with_sale_year(positive_discounts(resales))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "region",
            "sale_year",
            "place",
            "transaction_id",
            "full_address",
            "price",
            "expected_price",
            (col("expected_price") - col("price")).alias("shortfall"),
            "discount",
        )
    )


def _with_sale_year(resales: DataFrame) -> DataFrame:
    return resales.withColumn("sale_year", year("transfer_date"))
