"""Cluster districts into market segments, so that low-volume ones can share a discount estimate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    stddev_pop,
)

from undersold.plans.eligibility import above_price_floor, is_forced, sold_since
from undersold.plans.sales import deduplicate_sales
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import materialize, run_concurrently

FEATURES = ("b_share", "flat_share", "mean_log_price")

_DISTRICTS_PER_TASK = 100_000
# A standard deviation this small is floating-point error in a constant feature.
_MIN_SPREAD = 1e-12


def profile_districts(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``FEATURES`` per district, over the years in which category b was recorded."""
    eligible_sales = sales.filter(
        col("district").isNotNull()
        & above_price_floor(rules.price_floor)
        & sold_since(rules.forced_since)
    )
    is_flat = col("property_type") == "flat/maisonette"
    return (
        deduplicate_sales(
            eligible_sales, "district", "ppd_category", "property_type", "price"
        )
        .groupBy("district")
        .agg(
            (count_if(is_forced()) / count("*")).alias("b_share"),
            (count_if(is_flat) / count("*")).alias("flat_share"),
            avg(log("price")).alias("mean_log_price"),
        )
    )


def segment_districts(
    profiles: DataFrame, num_segments: int = 4, restarts: int = 8
) -> DataFrame:
    """Add each district's ``segment``, numbered in ascending order of price.

    Runs k-means on the standardised features. It can converge to a poor local optimum, so the
    model with the lowest training cost across several seeds is used.
    """
    profiles = materialize(profiles)
    num_districts, *feature_stats = profiles.agg(
        count("*"), *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if not num_districts or all(stddev <= _MIN_SPREAD for _, stddev in feature_stats):
        return profiles.withColumn("segment", lit(0))

    standardised = [
        F.round((col(name) - mean) / stddev, 9) if stddev > _MIN_SPREAD else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    # Initialisation samples by position, so reproducibility needs fixed partitioning and order.
    features_df = materialize(
        profiles.withColumn("features", array_to_vector(array(*standardised)))
        .repartition(1 + num_districts // _DISTRICTS_PER_TASK, "district")
        .sortWithinPartitions("district")
    )
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=seed).fit, features_df)
        for seed in range(restarts)
    ]
    models = run_concurrently(features_df.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = get(lit(segment_ids), col("prediction")).alias("segment")
    return best_model.transform(features_df).select(*profiles.columns, segment)
