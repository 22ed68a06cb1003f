"""Bootstrap confidence intervals and sigma-clipped estimates of the mean discount."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
)

from undersold.functions.numbers import deterministic_sum
from undersold.operators.frames import spread
from undersold.operators.joins import Dimension
from undersold.plans.discounts import positive_discounts
from undersold.session import materialize

# A Poisson(1) count exceeds this with a probability below one in a billion.
_MAX_DRAWS = 12
# Keeps rounding error from removing a value that lies exactly on a clipping bound.
_LIMIT_SLACK = 1 + 1e-12


def bootstrap_interval(
    resales: DataFrame, resamples: int = 1_000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return each region's mean positive discount with a bootstrap percentile interval.

    Uses a Poisson bootstrap clustered by address: each address appears in each resample a
    Poisson(1) number of times, with all its resales. That count is derived from a hash, so it
    needs no coordination between tasks and is deterministic across retries.
    """
    address_stats = materialize(
        positive_discounts(resales)
        .groupBy("region", "full_address")
        .agg(
            F.count("*").alias("n"),
            F.sum("discount").alias("total"),
            deterministic_sum(col("discount")).alias("rounded_total"),
            F.min("discount").alias("least"),
            F.max("discount").alias("greatest"),
        )
        .withColumn("full_address", xxhash64(lit(seed), "full_address"))
    )
    weight = col("times")
    mean = try_divide(F.sum(weight * col("rounded_total")), F.sum(weight * col("n")))
    tail = (1 - confidence) / 2
    intervals = (
        spread(address_stats)
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("lot", xxhash64("full_address", "resample"))
        .withColumn("times", _poisson_draws(col("lot")))
        .groupBy("region", "resample")
        .agg(mean.alias("mean"))
        .groupBy("region")
        .agg(percentile("mean", [tail, 1 - tail]).alias("bounds"))
    )
    region_stats = address_stats.groupBy("region").agg(
        F.sum("n").alias("resale_count"),
        F.count("*").alias("address_count"),
        (F.sum("total") / F.sum("n")).alias("discount"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    clamped_bounds = {
        name: greatest("least", least("greatest", get("bounds", index)))
        for index, name in enumerate(["ci_low", "ci_high"])
    }
    joined = region_stats.join(intervals, "region")
    return joined.withColumns(clamped_bounds).drop("least", "greatest", "bounds")


def sigma_clipped_mean(
    resales: DataFrame,
    by: Sequence[str] = ("region", "property_type"),
    sigmas: float = 3.0,
) -> DataFrame:
    """Return each group's mean discount, excluding values beyond ``sigmas`` standard deviations.

    Outliers are removed iteratively until none remain. A group's retained values always form an
    interval, so each iteration is one aggregation over the groups that have not yet converged.
    """
    value = col("discount")
    discounts = materialize(resales.select(struct(*by).alias("group"), value).dropna())
    agg_exprs = [
        F.count("*").alias("kept_count"),
        avg(value).alias("mean_discount"),
        stddev_pop(value).alias("sd_discount"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ]
    min_value = col("least")
    max_value = col("greatest")
    max_deviation = col("sd_discount") * (sigmas * _LIMIT_SLACK)
    low = col("mean_discount") - max_deviation
    high = col("mean_discount") + max_deviation
    has_outliers = (min_value < max_value) & ((min_value < low) | (max_value > high))
    bounds = [
        greatest(low, min_value).alias("low"),
        least(high, max_value).alias("high"),
    ]
    is_inlier = value.between(col("low"), col("high"))

    stats = materialize(
        discounts.groupBy("group").agg(*agg_exprs, F.count("*").alias("size"))
    )
    size_bytes = Dimension.measured(stats, ["group"]).size_bytes
    converged = []
    for iteration in count():
        converged.append(
            stats.filter(~has_outliers).withColumn("rounds", lit(iteration))
        )
        pending = stats.filter(has_outliers).select("group", "size", *bounds)
        if pending.isEmpty():
            break
        inliers = (
            Dimension(pending, ["group"], size_bytes)
            .join(discounts, "inner")
            .filter(is_inlier)
        )
        stats = materialize(
            inliers.groupBy("group").agg(*agg_exprs, F.max("size").alias("size"))
        )

    removed_count = (col("size") - col("kept_count")).alias("removed_count")
    return reduce(DataFrame.unionByName, converged).select(
        "group.*", "rounds", "kept_count", removed_count, "mean_discount", "sd_discount"
    )


def _poisson_draws(hash_value: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_DRAWS))
    return sum(
        (hash_value >= int((probability - 0.5) * 2**64)).cast("int")
        for probability in cdf
    )
