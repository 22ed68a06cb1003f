"""Stored resale discounts that are refreshed incrementally as sales change.

A discount depends only on earlier sales at the same address. Inserting, updating or deleting a
sale therefore affects only the resales on or after its date, so only that tail of the history is
repriced. Repricing needs two earlier records: the last sale and the last retained leg. The legs
are therefore persisted too, in the same table as the resales.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from undersold.functions.text import strip_braces
from undersold.operators.frames import latest_per_key
from undersold.operators.joins import Dimension
from undersold.operators.screens import KeyScreen
from undersold.operators.windows import SLICE
from undersold.plans.discounts import DETAIL_COLUMNS, price_legs
from undersold.plans.eligibility import (
    prefilter_histories,
    is_forced,
    is_ordinary,
    select_pricing_legs,
)
from undersold.plans.enrich import Market
from undersold.plans.sales import ADDRESS_KEY, HISTORY_ORDER, clean_sales
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import Stage, materialize, passing_stages, run_concurrently
from undersold.sources.stored import (
    DEFAULT_BUCKETS,
    Partitioning,
    StoredTable,
    bucket_of,
    build_bucket_filter,
    get_or_init_bucket_count,
)
from undersold.updates.changes import SALE_KEY, get_latest_changes
from undersold.updates.sales_table import (
    STORED_SALE_KEY,
    NULL_DATE_SENTINEL,
    sort_by_location,
    sale_day_number,
    history_ends,
    with_partition_columns,
    open_sales_table,
)

_LEG_KEY = ("bucket", *SALE_KEY)
_LEG_COLUMNS = (*SALE_KEY, *ADDRESS_KEY, "transfer_date", "hpi")
_LEG_SCHEMA = (
    "transaction_id string, region string, full_address string, postcode string, district string, "
    "property_type string, tenure string, new_build boolean, transfer_date date, price long, "
    "transfer_date_lag date, price_lag long, months_since_last_sale int, hpi double, "
    "hpi_lag double, hpi_ratio double, expected_price double, discount double, "
    "discount_conservative double, bucket int"
)


class DiscountTable:
    """Stored sales and resale tables, priced with a fixed index, lookup and rules.

    Attributes:
        sales: The cleaned sales.
        legs: All eligible legs with a matching index month. Priced resales include all detail
            columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Market,
        rules: Rules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.sales = open_sales_table(spark, f"{path}/sales")
        by_bucket = Partitioning(["bucket"], _LEG_SCHEMA)
        self.legs = StoredTable(spark, f"{path}/legs", _LEG_KEY, partitioning=by_bucket)
        self._buckets = get_or_init_bucket_count(spark, path, buckets)
        self._spark = spark
        self._market = market
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the current detail record for each resale."""
        return (
            self.legs.read()
            .filter(col("hpi_ratio").isNotNull())
            .select(*DETAIL_COLUMNS)
        )

    def rebuild(self, sales: DataFrame) -> None:
        """Replace the stored sales with the cleaned ``sales``, and recompute all discounts."""
        self.sales.replace(
            sort_by_location(with_partition_columns(sales, self._buckets))
        )
        self._price_all()

    def add_sales(self, sales: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of cleaned sales and refresh the discounts. Idempotent on replay."""
        new_sales = with_partition_columns(sales, self._buckets)
        self.sales.append(new_sales, batch_id)
        if not self.legs.exists():
            self._price_all()
            return
        with passing_stages(self._spark, "refresh") as stage:
            cutoffs = stage(self._starts(new_sales))
            self._refresh(cutoffs, stage(history_ends(self._sales_at, cutoffs)), stage)

    def apply_changes(self, updates: DataFrame) -> DataFrame:
        """Apply additions, corrections and deletions, which must be newer than any already applied.

        A single scan of the stored ids locates the existing rows. Addresses with no potentially
        forced sale, before or after the changes, have no legs to refresh. The sales table is
        written last, so an interrupted run can be retried safely.

        Returns:
            The ``old`` and ``new`` row of each changed resale; null where the row is absent.
        """
        with passing_stages(self._spark, "refresh") as stage:
            changes = stage(get_latest_changes(updates))
            cleaned_id = strip_braces(col("transaction_id")).alias("transaction_id")
            changed_ids = Dimension.measured(
                changes.select(cleaned_id), SALE_KEY
            ).screened()
            upserts = with_partition_columns(
                clean_sales(changes.filter(~col("is_deleted"))), self._buckets
            )
            key_columns = [*STORED_SALE_KEY, *ADDRESS_KEY, "transfer_date"]
            existing = changed_ids.join(
                self.sales.read().select(*key_columns), "left_semi"
            )
            upserts, existing = run_concurrently(
                self._spark, partial(stage, upserts), partial(stage, existing)
            )

            def read_updated_sales(
                addresses: Dimension, partitions: Column
            ) -> DataFrame:
                stored = self._sales_at(addresses, partitions)
                unchanged = changed_ids.join(stored, "left_anti", costly=True)
                return unchanged.unionByName(
                    addresses.join(upserts.filter(partitions), "inner")
                )

            forced_sales = self.sales.read().unionByName(upserts).filter(is_forced())
            affected = existing.unionByName(upserts.select(*key_columns))
            cutoffs = stage(
                self._starts(KeyScreen.of(forced_sales, ADDRESS_KEY).passing(affected))
            )
            # Changes go back years and span most partitions, so those are scanned only once.
            diff = self._refresh(
                cutoffs, history_ends(read_updated_sales, cutoffs, stage), stage
            )
            deletions = existing.select(*STORED_SALE_KEY).subtract(
                upserts.select(*STORED_SALE_KEY)
            )
            self.sales.merge(upserts, deletions)
        return diff

    def _price_all(self) -> None:
        with passing_stages(self._spark, "rebuild") as stage:
            legs = stage(self._indexed_legs(prefilter_histories(self.sales.read())))
            self.legs.replace(self._with_detail(legs, price_legs(legs, self._rules)))

    def _sales_at(self, addresses: Dimension, partitions: Column) -> DataFrame:
        return addresses.join(self.sales.read(partitions), "inner")

    def _starts(self, affected_sales: DataFrame) -> DataFrame:
        """Return each affected address with the cutoff day, ``since``, to reprice it from."""
        # With a minimum sale count rule, a later sale can make an earlier resale eligible.
        since = (
            lit(NULL_DATE_SENTINEL)
            if self._rules.needs_sale_count
            else sale_day_number()
        )
        sales_with_address = affected_sales.filter(col("full_address").isNotNull())
        return sales_with_address.groupBy("bucket", *ADDRESS_KEY).agg(
            F.min(since).alias("since")
        )

    def _refresh(
        self, cutoffs: DataFrame, history_tails: DataFrame, stage: Stage
    ) -> DataFrame:
        """Reprice the history tails of the addresses in ``cutoffs``, and merge the changed rows."""
        legs, (prior_legs, stale_legs) = run_concurrently(
            self._spark,
            lambda: stage(self._indexed_legs(history_tails).drop(SLICE)),
            lambda: self._stored_legs(cutoffs, history_tails, stage),
        )
        resales = price_legs(
            legs.unionByName(prior_legs, allowMissingColumns=True), self._rules
        )
        return self._merge(stale_legs, self._with_detail(legs, resales))

    def _stored_legs(
        self, cutoffs: DataFrame, history_tails: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame]:
        """Return the last unaffected leg of each address in ``cutoffs``, and the legs after it."""
        # If the last sale before the cutoff is ordinary, the next sale determines if it is a leg.
        to_recheck = history_tails.filter(col("is_earlier") & is_ordinary())
        to_recheck = to_recheck.select(
            *ADDRESS_KEY, col("transaction_id").alias("reopened")
        )
        bounds = stage(
            cutoffs.drop("bucket").join(to_recheck, list(ADDRESS_KEY), "left")
        )
        stored = self.legs.read(build_bucket_filter(cutoffs))
        stored = stage(
            Dimension.measured(bounds, ADDRESS_KEY).screened().join(stored, "inner")
        )
        needs_recheck = col("transaction_id").eqNullSafe(col("reopened"))
        is_stale = needs_recheck | (sale_day_number() >= col("since"))
        unaffected = stored.filter(~is_stale).select(
            *_LEG_COLUMNS, lit(True).alias("is_indexed")
        )
        return stage(
            latest_per_key(unaffected, ADDRESS_KEY, HISTORY_ORDER)
        ), stored.filter(is_stale)

    def _indexed_legs(self, sales: DataFrame) -> DataFrame:
        return self._market.join(
            select_pricing_legs(sales, self._rules), self._rules
        ).filter("is_indexed")

    def _with_detail(self, legs: DataFrame, resales: DataFrame) -> DataFrame:
        """Join the resale details onto the legs, and add ``bucket`` to match the table schema."""
        detail = resales.drop(*_LEG_COLUMNS[1:])
        priced = legs.select(*_LEG_COLUMNS).join(detail, list(SALE_KEY), "left")
        return priced.select(*DETAIL_COLUMNS, bucket_of("full_address", self._buckets))

    def _merge(self, stale_legs: DataFrame, refreshed_legs: DataFrame) -> DataFrame:
        """Replace the stored ``stale_legs`` with ``refreshed_legs``; return the changed resales."""
        row = struct(*DETAIL_COLUMNS, "bucket")
        old = col("old")
        new = col("new")
        joined = stale_legs.select(*SALE_KEY, row.alias("old")).join(
            refreshed_legs.select(*SALE_KEY, row.alias("new")), list(SALE_KEY), "full"
        )
        changed_legs = materialize(joined.filter(~old.eqNullSafe(new)))
        is_deleted_or_moved = old.isNotNull() & ~old["bucket"].eqNullSafe(new["bucket"])
        upserts = changed_legs.filter(new.isNotNull()).select("new.*")
        self.legs.merge(
            upserts, changed_legs.filter(is_deleted_or_moved).select("old.*")
        )
        resale_columns = {
            name: when(
                col(name)["hpi_ratio"].isNotNull(), col(name).dropFields("bucket")
            )
            for name in ("old", "new")
        }
        return changed_legs.withColumns(resale_columns).filter(~old.eqNullSafe(new))


def classify_resale_changes(diff: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the resales a refresh ``added`` or ``removed``, or whose discount it ``changed``."""
    old = col("old.discount")
    new = col("new.discount")
    discount_changed = (old.isNull() != new.isNull()) | (F.abs(new - old) > tolerance)
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(discount_changed, "changed")
    )
    return diff.filter(change_type.isNotNull()).select(
        *SALE_KEY,
        change_type.alias("change"),
        coalesce("new.region", "old.region").alias("region"),
        old.alias("old_discount"),
        new.alias("new_discount"),
    )
