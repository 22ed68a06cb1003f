"""Validation, deduplication and publication delay metrics for the monthly change feed.

``record_status`` holds the operation type. An addition or a correction upserts the whole row by
id; a deletion removes it. For each transaction, the latest change by ``CHANGE_ORDER`` takes
precedence, regardless of arrival time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lower, percentile, when

from undersold.functions.dates import parse_sale_date
from undersold.operators.frames import latest_per_key
from undersold.sources.schemas import SALE_COLUMNS

ADDED, CHANGED, DELETED = "a", "c", "d"
CHANGE_ORDER = ("release_date", "change_id")
SALE_KEY = ("transaction_id",)


def has_status(*statuses: str) -> Column:
    """Return whether a change has one of ``statuses``, ignoring the record's case. Never null."""
    return lower("record_status").isin(*statuses).eqNullSafe(True)


def is_valid_change() -> Column:
    """Return whether a change is an addition, a correction or a deletion."""
    return has_status(ADDED, CHANGED, DELETED)


def valid_changes(updates: DataFrame) -> DataFrame:
    """Return the valid changes as raw sales, with ``CHANGE_ORDER`` and ``is_deleted`` columns."""
    is_deleted = has_status(DELETED).alias("is_deleted")
    return updates.filter(is_valid_change()).select(
        *SALE_COLUMNS, *CHANGE_ORDER, is_deleted
    )


def ignored_changes(updates: DataFrame) -> DataFrame:
    """Return the distinct changes whose status is unknown or null."""
    return updates.filter(~is_valid_change()).distinct()


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest valid change for each transaction."""
    return latest_per_key(valid_changes(updates), SALE_KEY, CHANGE_ORDER)


def measure_delays(updates: DataFrame) -> DataFrame:
    """Summarize the days from sale to publication for additions, per release and category."""
    delay_days = datediff("release_date", parse_sale_date(col("transfer_date"))).alias(
        "days"
    )
    group_keys = ["release_date", "ppd_category"]
    delay_counts = (
        updates.filter(has_status(ADDED) & col("transfer_date").isNotNull())
        .select(
            "change_id",
            "release_date",
            lower("ppd_category").alias("ppd_category"),
            delay_days,
        )
        .distinct()
        .groupBy(*group_keys, "days")
        .count()
    )
    # Each group now has at most one row per calendar day, few enough for the built-in percentile.
    count = col("count")
    return delay_counts.groupBy(*group_keys).agg(
        F.sum(count).alias("sale_count"),
        percentile("days", 0.5, count).alias("median_days"),
        percentile("days", 0.9, count).alias("p90_days"),
        F.max("days").alias("max_days"),
        F.sum(when(col("days") > 365, count).otherwise(0)).alias("over_year_count"),
    )
