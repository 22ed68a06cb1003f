"""Cleaned sales, partitioned so that an address's recent history can be read without a full scan."""

import operator
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_date

from undersold.operators.frames import latest_per_key, with_costly_column
from undersold.operators.joins import Dimension
from undersold.plans.sales import ADDRESS_KEY, HISTORY_ORDER, PRICING_COLUMNS
from undersold.session import Stage
from undersold.sources.stored import (
    Partitioning,
    StoredTable,
    bucket_of,
    build_bucket_filter,
)

PARTITION_COLUMNS = ("bucket", "period")
STORED_SALE_KEY = (*PARTITION_COLUMNS, "transaction_id")
# Day number for sales with a null date, so that they sort first in an address's history.
NULL_DATE_SENTINEL = -(2**30)

_PERIOD_DAYS = 5 * 365
_SCHEMA = (
    "transaction_id string, full_address string, transfer_date date, price long, "
    "ppd_category string, postcode string, district string, property_type string, tenure string, "
    "new_build boolean, bucket int, period int"
)

# Joins a table of addresses to their sales in the partitions matching a filter.
SalesReader = Callable[[Dimension, Column], DataFrame]


def open_sales_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the sales table, partitioned by address hash ``bucket`` and five-year ``period``."""
    return StoredTable(
        spark,
        path,
        STORED_SALE_KEY,
        partitioning=Partitioning(PARTITION_COLUMNS, _SCHEMA),
    )


def with_partition_columns(sales: DataFrame, num_buckets: int) -> DataFrame:
    """Select the pricing and partition columns. Sales without an address are bucketed by ID."""
    bucket_key = coalesce("full_address", "transaction_id")
    return sales.select(
        *PRICING_COLUMNS,
        bucket_of(bucket_key, num_buckets),
        _period_from_day(sale_day_number())
    )


def sort_by_location(sales: DataFrame) -> DataFrame:
    """Sort sales by location within partitions to improve compression of shared address text."""
    sorted_sales = sales.sortWithinPartitions("district", "postcode", *ADDRESS_KEY)
    # Spark eliminates a sort followed by a shuffle unless there is a generator between them.
    return with_costly_column(sorted_sales, "period", col("period"))


def sale_day_number() -> Column:
    """Return the sale date as days since the Unix epoch, or ``NULL_DATE_SENTINEL`` if null."""
    return coalesce(unix_date("transfer_date"), lit(NULL_DATE_SENTINEL))


def history_ends(
    read_sales: SalesReader, cutoffs: DataFrame, stage: Stage = lambda df: df
) -> DataFrame:
    """Return each address's sales from its cutoff on, plus the prior sale, flagged ``is_earlier``.

    Reads are pruned to the buckets of these addresses. Older periods are scanned only for buckets
    where an address has no prior sale in the recent periods.

    Args:
        cutoffs: One row per ``full_address``, with its ``bucket`` and the day number ``since``.
            This DataFrame is read several times.
        stage: If given, each partition is read once, and the result is cheap to read again.
    """
    cutoffs = Dimension.measured(cutoffs, ["bucket", *ADDRESS_KEY]).screened()
    buckets_by_start = defaultdict(list)
    for bucket, period in (
        cutoffs.table.groupBy("bucket").agg(_period_from_day(F.min("since"))).collect()
    ):
        buckets_by_start[period].append(bucket)
    predicates = (
        col("bucket").isin(ids) & (col("period") >= p)
        for p, ids in buckets_by_start.items()
    )
    is_recent = reduce(operator.or_, predicates, lit(False))

    def read_address_sales(partition_filter: Column) -> DataFrame:
        return read_sales(cutoffs, partition_filter).withColumn(
            "is_earlier", sale_day_number() < col("since")
        )

    recent_sales = stage(read_address_sales(is_recent))
    matched_addresses = (
        recent_sales.filter("is_earlier").select(*ADDRESS_KEY).distinct()
    )
    unmatched_addresses = cutoffs.table.join(
        matched_addresses, list(ADDRESS_KEY), "left_anti"
    )
    older_sales = read_address_sales(
        ~is_recent & build_bucket_filter(unmatched_addresses)
    )
    prior_sales = recent_sales.filter("is_earlier").unionByName(older_sales)
    latest_prior_sales = stage(latest_per_key(prior_sales, ADDRESS_KEY, HISTORY_ORDER))
    return recent_sales.filter(~col("is_earlier")).unionByName(latest_prior_sales)


def _period_from_day(day_number: Column) -> Column:
    return floor(day_number / _PERIOD_DAYS).cast("int").alias("period")
