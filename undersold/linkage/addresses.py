"""Fuzzy address matching, clustering of variants, and the effect of linkage on discounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    lower,
    replace,
    substr,
    when,
)

from undersold.operators.components import connected_components
from undersold.operators.edit_distance import find_near_duplicate_pairs
from undersold.operators.joins import Dimension
from undersold.operators.screens import KeyScreen
from undersold.plans.discounts import (
    discount_aggregates,
    positive_discounts,
    price_resales,
)
from undersold.plans.eligibility import prefilter_histories
from undersold.plans.enrich import Market
from undersold.plans.sales import ADDRESS_KEY, PRICING_COLUMNS
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import materialize, stage

_LINK_PARTS = ("paon", "saon", "street", "locality", "town_city", "postcode")


def find_similar_addresses(sales: DataFrame) -> DataFrame:
    """Return all address pairs with the same house and unit and an edit distance of at most 2."""
    prefix_length = length(concat_ws(", ", "paon", "saon", lit("")))
    pairs = find_near_duplicate_pairs(
        sales.filter(col("paon") != ""),
        block=["paon", "saon"],
        text="full_address",
        varying_part=substr("full_address", prefix_length + 1),
    )
    return pairs.toDF("address_a", "address_b", "distance")


def cluster_addresses(sales: DataFrame) -> DataFrame:
    """Return each address with the minimum address and the size of its cluster of variants.

    Ignoring case and spaces, two addresses are linked if they share house and unit, and either
    the postcode or the street, locality and town. Clusters are the connected components of
    these links.
    """
    parts = (lower(name).alias(name) for name in _LINK_PARTS)
    with_address = sales.filter(col("full_address").isNotNull())
    variants = stage(
        with_address.select("full_address", *parts).distinct(), "spellings"
    )
    links = variants.select(
        "full_address", explode(_link_keys()).alias("link")
    ).dropna()
    # Prefilter to repeated keys: most keys have a single variant and produce no links.
    links = stage(KeyScreen.of_repeats(links, ["link"]).passing(links), "links")
    # Connect each address to the minimum address for its key to avoid generating all pairs.
    hubs = (
        links.groupBy("link")
        .agg(F.min("full_address").alias("hub"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    edges = (
        Dimension.computed(hubs, ["link"])
        .join(links, "inner")
        .select("hub", "full_address")
    )
    clusters = connected_components(edges).withColumnRenamed("node", "full_address")
    return (
        variants.select("full_address")
        .distinct()
        .join(clusters, "full_address", "left")
        .select(
            "full_address",
            coalesce("smallest", "full_address").alias("cluster_address"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def summarize_linked(
    sales: DataFrame, clusters: DataFrame, market: Market, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize discounts by region, treating each address cluster as one sales history.

    ``recovered_count`` counts the resales that exact matching misses. Results can differ only
    for homes with multiple address variants, so only their sales are priced under both exact
    and linked matching, in a single pass.
    """
    cluster_lookup = Dimension.computed(
        clusters.filter(col("cluster_size") > 1), ADDRESS_KEY
    )
    cluster = col("cluster_address")
    match_mode = col("matching")
    modes = when(cluster.isNull(), lit(["either"])).otherwise(lit(["exact", "linked"]))
    address = when(match_mode == "linked", cluster).otherwise(col("full_address"))
    sales_by_mode = (
        cluster_lookup.screened()
        .join(sales)
        .withColumn("matching", explode(modes))
        .withColumn("full_address", address)
        .select(*PRICING_COLUMNS, match_mode)
    )
    keys = [*ADDRESS_KEY, "matching"]
    histories = prefilter_histories(stage(sales_by_mode, "linked-sales"), keys)
    resales = price_resales(histories, market, rules, keys)
    resales = materialize(
        resales.select(
            "transaction_id", "region", "discount", "discount_conservative", match_mode
        )
    )
    exact = resales.filter(match_mode == "exact").select(
        "transaction_id", lit(True).alias("found")
    )
    is_recovered = (match_mode == "linked") & col("found").isNull()
    count, *means = discount_aggregates()
    return (
        positive_discounts(resales.filter(match_mode != "exact"))
        .join(exact, "transaction_id", "left")
        .groupBy("region")
        .agg(count, count_if(is_recovered).alias("recovered_count"), *means)
    )


def _link_keys() -> Column:
    """Build postcode and street keys from lowercase parts; null if a required part is empty."""
    paon, saon, street, locality, town, postcode = (
        replace(name, lit(" "), lit("")) for name in _LINK_PARTS
    )
    has_house = paon != ""
    postcode_key = when(has_house & (postcode != ""), array(paon, saon, postcode))
    street_key = when(
        has_house & (street != "") & (town != ""),
        array(paon, saon, street, locality, town),
    )
    return array(postcode_key, street_key)
