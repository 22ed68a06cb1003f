"""Query entry points that run the models on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from undersold.models import (
    means,
    mixture,
    predictions,
    regression,
    repeat_sales,
    repossessions,
    segments,
)
from undersold.operators.joins import Dimension
from undersold.plans.discounts import summarize_discounts
from undersold.plans.inputs import InputTables
from undersold.session import materialize


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each nation's quarterly price index from ordinary repeat sales."""
    return repeat_sales.regional_index(InputTables(spark, folder).located_pairs())


def weighted_repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the repeat-sales index with long holding periods down-weighted."""
    return repeat_sales.regional_index(
        InputTables(spark, folder).located_pairs(), weighted=True
    )


def published_index_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each nation's weighted repeat-sales index with the published index, by quarter."""
    inputs = InputTables(spark, folder)
    estimated_index = repeat_sales.regional_index(inputs.located_pairs(), weighted=True)
    return repeat_sales.compare_with_published(
        estimated_index, inputs.table("hpi_monthly")
    )


def robust_district_index(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a yearly repeat-sales index per district, robust to mistyped and extreme prices."""
    return repeat_sales.district_index(InputTables(spark, folder).pairs("district"))


def discount_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% confidence interval for each nation's mean discount by resampling addresses."""
    return means.bootstrap_interval(InputTables(spark, folder).resales())


def clipped_mean_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean discount, excluding outliers in both tails instead of all gains."""
    return means.sigma_clipped_mean(InputTables(spark, folder).resales())


def discount_drivers_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress the discount on holding period, market growth, property type and tenure."""
    return regression.regress_discounts(InputTables(spark, folder).resales())


def hedonic_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sale's expected price and discount from property attributes."""
    return predictions.predict_prices(InputTables(spark, folder).sales)


def forced_resale_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each resale from 2020 on is in the possibly forced category."""
    pairs = InputTables(spark, folder).located_pairs(
        "district", "property_type", "tenure", "new_build"
    )
    return predictions.score_forced_resales(pairs)


def discount_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share and discount of distressed and market-price resales in category b."""
    return mixture.describe_mixture(
        spark, mixture.fit_mixture(InputTables(spark, folder).resales())
    )


def resale_forced_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resale used to fit the mixture, with its probability of being forced."""
    resales = (
        InputTables(spark, folder)
        .resales()
        .select("transaction_id", "region", "discount")
    )
    resales = materialize(resales)
    scored = mixture.with_forced_probability(resales, mixture.fit_mixture(resales))
    return scored.dropna(subset="forced_probability")


def repossession_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each category b sale and add its nation's mean repossession discount."""
    classified = _repossession_verdicts(spark, folder)
    summary = repossessions.summarize_repossessions(classified)
    joined = Dimension.computed(summary, ["region"]).join(classified)
    return joined.select(*classified.columns, "repossession_discount")


def repossession_discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each nation's mean discount for true repossessions alongside the published mean."""
    summary = repossessions.summarize_repossessions(
        _repossession_verdicts(spark, folder)
    )
    published = summarize_discounts(InputTables(spark, folder).resales()).select(
        "region", "discount"
    )
    return summary.join(
        published.toDF("region", "published_discount"), "region", "left"
    )


def district_market_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the districts into four housing market segments."""
    return segments.segment_districts(
        segments.profile_districts(InputTables(spark, folder).sales)
    )


def _repossession_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = InputTables(spark, folder)
    features = repossessions.gather_evidence(inputs.sales, inputs.market)
    return repossessions.identify_repossessions(features)
