"""Price indices estimated from the ordinary repeat sales in the register.

Spark aggregates the sale pairs into cells. The cell count per location is bounded by the date
range, not by the number of sales. Each location's index is then fitted in a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    expm1,
    floor,
    log,
    trunc,
    unix_date,
    var_pop,
    year,
)

from undersold.functions.text import UNKNOWN_REGION
from undersold.models import index_solvers
from undersold.plans.eligibility import held_longer_than, is_ordinary
from undersold.rules import DEFAULT_RULES, Rules

# Binning log returns at this width changes the robust loss by under 0.032%: its curvature is at
# most 10, a bin's variance is at most width ** 2 / 4, and the loss is at least 0.1.
_RETURN_BIN_WIDTH = 0.005


def regional_index(
    located_pairs: DataFrame, weighted: bool = False, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a quarterly least-squares index per known region, with its first quarter as base 100.

    With ``weighted``, long holding periods are down-weighted because their returns are noisier.
    """
    index = _fit_index(
        located_pairs.where(col("region") != UNKNOWN_REGION),
        place="region",
        period_of=lambda date_col: unix_date(trunc(date_col, "quarter")),
        detail=col("months_since_last_sale").alias("months"),
        solver=(
            index_solvers.variance_weighted if weighted else index_solvers.least_squares
        ),
        rules=rules,
    )
    dated_index = index.withColumn("period", date_from_unix_date("period"))
    return dated_index.withColumnRenamed("period", "quarter_start")


def district_index(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit a yearly index per district using a robust loss, with its first year as base 100."""
    index = _fit_index(
        pairs,
        place="district",
        period_of=year,
        detail=floor(col("log_return") / _RETURN_BIN_WIDTH).alias("return_bin"),
        solver=index_solvers.least_smooth_deviations,
        rules=rules,
    )
    return index.withColumnRenamed("period", "sale_year")


def compare_with_published(
    estimated_index: DataFrame, published_index: DataFrame
) -> DataFrame:
    """Compute how much a ``regional_index`` exceeds the published headline per shared quarter.

    The two have different base periods, so ``gap`` is relative to their mean log ratio. Any
    drift in it propagates directly to the discounts of properties held over that period.
    """
    published = (
        published_index.where(col("hpi") > 0)
        .groupBy("region", trunc("index_month", "quarter").alias("quarter_start"))
        .agg(avg("hpi").alias("published_level"))
    )
    log_ratio = log(col("index_level") / col("published_level"))
    mean_log_ratio = avg(log_ratio).over(Window.partitionBy("region"))
    joined = estimated_index.join(published, ["region", "quarter_start"])
    return joined.withColumn("gap", expm1(log_ratio - mean_log_ratio))


def _fit_index(
    pairs: DataFrame,
    place: str,
    period_of: Callable[[str], Column],
    detail: Column,
    solver: Callable,
    rules: Rules,
) -> DataFrame:
    """Fit an index per location from ordinary pairs grouped by both periods and by ``detail``."""
    return (
        pairs.where(
            is_ordinary() & is_ordinary("_lag") & held_longer_than(rules.min_months)
        )
        .groupBy(
            col(place).alias("place"),
            period_of("transfer_date_lag").alias("earlier"),
            period_of("transfer_date").alias("later"),
            detail,
        )
        .agg(
            count("*").alias("n"),
            avg("log_return").alias("mean"),
            var_pop("log_return").alias("variance"),
        )
        .groupBy("place")
        .applyInPandas(
            index_solvers.make_index_udf(solver),
            "place string, period int, pair_count long, index_level double",
        )
        .withColumnRenamed("place", place)
    )
