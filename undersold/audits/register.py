"""Data quality checks for the sales register: profiling, duplicates, bulk deals and hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
)

from undersold.functions.nulls import all_not_null
from undersold.functions.text import UNKNOWN_REGION, postcode_letters
from undersold.operators.frames import spread
from undersold.operators.joins import Dimension
from undersold.plans.eligibility import above_price_floor, is_forced
from undersold.plans.sales import deduplicate_sales
from undersold.rules import DEFAULT_RULES, Rules

DEAL_KEY = ("postcode", "transfer_date", "price")

_BUCKETS_PER_SHARE = 16


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null, empty, padded and distinct counts and the maximum length of each column.

    Values are pre-aggregated before the shuffle, so low-cardinality columns are cheap to profile.
    """
    strings = spread(df.select(*(col(name).cast("string") for name in columns)))
    cells = strings.unpivot([], list(columns), "column_name", "value").withColumn(
        "n", lit(1)
    )
    # Add a zero-count row per column so that an empty table still gets a full profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None).cast("string"), lit(0)
    )
    counts = (
        cells.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )

    value = col("value")
    checks = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": value.startswith(" ") | value.endswith(" "),
    }
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        *(
            F.sum(when(cond, col("n")).otherwise(0)).alias(name)
            for name, cond in checks.items()
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return each (address, date, price) combination that occurs more than once.

    An ``id_count`` of 1 means the same row was delivered repeatedly; a higher count means one
    sale was recorded under several ids.
    """
    sale_key = ["full_address", "transfer_date", "price"]
    return (
        sales.filter(all_not_null(*sale_key))
        .groupBy(*sale_key, "transaction_id")
        .count()
        .groupBy(*sale_key)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("id_count"),
            F.min("transaction_id").alias("first_id"),
        )
        .filter(col("row_count") > 1)
    )


def filter_deal_candidates(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the deduplicated category b transactions that could be part of a portfolio deal."""
    valid = sales.filter(
        all_not_null("full_address", "transfer_date") & (col("postcode") != "")
    )
    candidates = valid.filter(is_forced() & above_price_floor(rules.price_floor))
    return deduplicate_sales(candidates, "full_address", *DEAL_KEY)


def find_bulk_purchases(
    sales: DataFrame, resales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find likely portfolio deals: multiple homes with the same postcode, sale date and price.

    The price is often the portfolio total, so the discounts of these sales are unreliable.
    """
    discounts = resales.select("transaction_id", "discount")
    return (
        filter_deal_candidates(sales, rules)
        .join(discounts, "transaction_id", "left")
        .groupBy(*DEAL_KEY)
        .agg(
            count_distinct("full_address").alias("address_count"),
            count("*").alias("sale_count"),
            count("discount").alias("resale_count"),
            avg("discount").alias("mean_discount"),
        )
        .filter(col("address_count") > 1)
    )


def find_unmatched_prefixes(located_sales: DataFrame, areas: Dimension) -> DataFrame:
    """Return postcode prefixes that match no region, with the country their letters would match."""
    prefixes = (
        located_sales.filter(
            (col("region") == UNKNOWN_REGION) & col("postcode").isNotNull()
        )
        .groupBy("prefix")
        .agg(count("*").alias("sale_count"), count_if(is_forced()).alias("b_count"))
    )
    with_area = prefixes.withColumn("postcode_area", postcode_letters(col("prefix")))
    return areas.join(with_area).select(
        *prefixes.columns,
        col("postcode_area").alias("letters"),
        col("country").alias("letters_country"),
    )


def find_frequent_places(sales: DataFrame, share: float = 0.002) -> DataFrame:
    """Return the addresses, postcodes and towns that account for more than ``share`` of sales.

    The first pass counts sales per hash bucket, like a single-row count-min sketch. A heavy
    hitter always falls in a frequent bucket, so the second pass counts only the places in those
    buckets, which avoids shuffling the long tail of rare places.
    """
    places = (
        sales.select(col("full_address").alias("address"), "postcode", "town_city")
        .withColumn("town", lower("town_city"))
        .unpivot([], ["address", "postcode", "town"], "place_kind", "place")
        .withColumn(
            "bucket", pmod(xxhash64("place"), math.ceil(_BUCKETS_PER_SHARE / share))
        )
    )
    # Each place kind has fewer than 1 / share frequent buckets, which bounds the broadcast size.
    frequent_buckets = (
        places.groupBy("place_kind", "bucket")
        .count()
        .withColumn(
            "threshold", F.sum("count").over(Window.partitionBy("place_kind")) * share
        )
        .filter(col("count") > col("threshold"))
    )
    return (
        places.dropna(subset="place")
        .join(broadcast(frequent_buckets), ["place_kind", "bucket"])
        .groupBy("place_kind", "place", "threshold")
        .agg(count("*").alias("estimated_count"))
        .filter(col("estimated_count") > col("threshold"))
        .drop("threshold")
    )
