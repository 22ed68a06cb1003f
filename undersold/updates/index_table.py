"""The stored monthly index, into which fetched months can be upserted in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from undersold.functions.pricing import INDEX_SERIES
from undersold.plans.enrich import INDEX_COLUMNS, INDEX_KEY, index_dimension
from undersold.plans.price_index import FETCH_ORDER, get_latest_levels
from undersold.session import materialize
from undersold.sources.stored import StoredTable


class IndexTable:
    """Price index table with one row per region and month, including its fetch metadata.

    The fetch metadata prevents a late-arriving response from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, INDEX_KEY)

    def create(self, index: DataFrame) -> None:
        """Initialize the table from an earlier index edition, unless it already exists.

        Any fetched record takes precedence over these initial rows.

        Raises:
            DuplicateKeyError: If the edition has multiple rows for a region and month.
        """
        if self.table.exists():
            return
        index_dimension(index)
        null_fetch_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in zip(FETCH_ORDER, ("timestamp", "long", "int"))
        }
        self.table.replace(index.select(*INDEX_COLUMNS).withColumns(null_fetch_columns))

    def levels(self) -> DataFrame:
        """Return the current index levels."""
        return self.table.read().select(*INDEX_COLUMNS)

    def upsert(self, records: DataFrame) -> DataFrame:
        """Upsert the latest ``index_records`` row per region and month, replacing the entire row.

        Returns:
            The region, month and ``action`` of every row written: ``inserted``, ``updated``,
            or ``unchanged`` if a newer fetch returned the same levels.
        """
        fetch_order = struct(*FETCH_ORDER)
        levels = struct(*INDEX_SERIES)
        stored = self.table.read().select(
            *INDEX_KEY, fetch_order.alias("stored_fetch"), levels.alias("stored_levels")
        )
        is_new = col("stored_fetch").isNull()
        action = (
            when(is_new, "inserted")
            .when(levels == col("stored_levels"), "unchanged")
            .otherwise("updated")
        )
        upserts = materialize(
            get_latest_levels(records)
            .join(stored, list(INDEX_KEY), "left")
            .filter(is_new | (fetch_order > col("stored_fetch")))
            .select(*INDEX_COLUMNS, *FETCH_ORDER, action.alias("action"))
        )
        self.table.merge(upserts.drop("action"))
        return upserts.select(*INDEX_KEY, "action")
