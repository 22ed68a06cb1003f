"""The stored sales register, which applies changes idempotently and in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from undersold.sources.schemas import SALE_COLUMNS, SALES_SCHEMA
from undersold.sources.stored import (
    DEFAULT_BUCKETS,
    Partitioning,
    StoredTable,
    bucket_of,
    build_bucket_filter,
    get_or_init_bucket_count,
)
from undersold.updates.changes import (
    CHANGE_ORDER,
    SALE_KEY,
    get_latest_changes,
    ignored_changes,
)

_RAW_SALE_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in SALES_SCHEMA
)
_BUCKET_PARTITIONING = Partitioning(
    ["bucket"],
    f"{_RAW_SALE_SCHEMA}, release_date date, change_id long, is_deleted boolean, bucket int",
)


class SalesRegister:
    """Raw sales table with one row per transaction, including its latest applied change.

    Deleted transactions are kept as tombstones so that an older, late-arriving change
    can't restore them.

    Attributes:
        table: The transactions, partitioned by a hash ``bucket`` of their ID.
        ignored: The changes rejected because of an invalid status.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._bucket = bucket_of(
            "transaction_id", get_or_init_bucket_count(spark, path, buckets)
        )
        self.table = StoredTable(
            spark, f"{path}/sales", SALE_KEY, partitioning=_BUCKET_PARTITIONING
        )
        self.ignored = StoredTable(spark, f"{path}/ignored_changes", ["change_id"])

    def create(self, raw_sales: DataFrame) -> None:
        """Initialize the register from a full snapshot's distinct rows, unless it already exists."""
        if self.table.exists():
            return
        initial_metadata = {
            "release_date": lit(None).cast("date"),
            "change_id": lit(None).cast("long"),
            "is_deleted": lit(False),
            "bucket": self._bucket,
        }
        self.table.replace(
            raw_sales.select(*SALE_COLUMNS).distinct().withColumns(initial_metadata)
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge changes that are newer than the stored rows in one atomic write."""
        self.ignored.merge(ignored_changes(updates))
        change_order = struct(*CHANGE_ORDER)
        stored_changes = self.applied_changes(
            build_bucket_filter(updates.select(self._bucket))
        )
        applied = stored_changes.select(*SALE_KEY, change_order.alias("applied"))
        self.table.merge(
            get_latest_changes(updates)
            .join(applied, list(SALE_KEY), "left")
            .filter(col("applied").isNull() | (change_order > col("applied")))
            .drop("applied")
            .withColumn("bucket", self._bucket)
        )

    def sales(self) -> DataFrame:
        """Return the current raw sales, excluding deleted transactions."""
        return self.table.read().filter(~col("is_deleted")).select(*SALE_COLUMNS)

    def applied_changes(self, partition_filter: Column | None = None) -> DataFrame:
        """Return the latest applied change for each changed transaction, including deletes."""
        return (
            self.table.read(partition_filter)
            .filter(col("change_id").isNotNull())
            .drop("bucket")
        )


def classify_applied_changes(
    register: SalesRegister, base_sales: DataFrame
) -> DataFrame:
    """Return each changed transaction's current state and whether it exists in ``base_sales``."""
    value_columns = [
        when(~col("is_deleted"), col(name)).alias(name)
        for name in ("price", "transfer_date", "ppd_category")
    ]
    base_keys = base_sales.select(*SALE_KEY, lit(True).alias("known")).distinct()
    in_base = col("known").isNotNull().alias("in_base")
    return (
        register.applied_changes()
        .join(base_keys, list(SALE_KEY), "left")
        .select(
            *SALE_KEY,
            "change_id",
            "release_date",
            "is_deleted",
            in_base,
            *value_columns,
        )
    )
