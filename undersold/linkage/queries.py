"""Address linkage queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from undersold.linkage.addresses import (
    cluster_addresses,
    find_similar_addresses,
    summarize_linked,
)
from undersold.plans.inputs import InputTables


def similar_address_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find near-duplicate addresses that split a home's sales history under exact matching."""
    return find_similar_addresses(InputTables(spark, input_dir).sales)


def address_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the variants of each home's address using transitive matches."""
    return cluster_addresses(InputTables(spark, input_dir).sales)


def linked_address_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize discounts by region after address linkage, and count the recovered resales."""
    inputs = InputTables(spark, input_dir)
    clusters = cluster_addresses(inputs.sales)
    return summarize_linked(inputs.sales, clusters, inputs.market)
