"""Sale version history (SCD Type 2) and point-in-time results for each release."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from undersold.functions.dates import whole_months_between
from undersold.functions.nulls import all_not_null
from undersold.operators.frames import latest_per_key, with_costly_column
from undersold.operators.joins import Dimension
from undersold.operators.screens import KeyScreen
from undersold.operators.temporal import FIRST, LAST, editions, lag_over_editions
from undersold.plans.discounts import summarize_discounts, with_discounts
from undersold.plans.eligibility import (
    prefilter_histories,
    is_eligible,
    is_forced,
    is_resale_leg,
)
from undersold.plans.enrich import Market
from undersold.plans.sales import (
    ADDRESS_KEY,
    HISTORY_ORDER,
    PAIRING_COLUMNS,
    clean_sales,
)
from undersold.rules import DEFAULT_RULES, FORCED, ORDINARY, Rules
from undersold.session import stage
from undersold.sources.schemas import SALE_COLUMNS
from undersold.updates.changes import SALE_KEY, valid_changes

_LEG_ATTRIBUTE_COLUMNS = (*PAIRING_COLUMNS, "postcode", "property_type", "new_build")


def sale_versions(raw_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one raw row per sale version, valid over ``[valid_from, valid_to)``.

    Snapshot rows have a null ``valid_from``, and current versions have a null ``valid_to``. Only
    a transaction's last change in each release is used, so its event set contains the original row
    and at most one event per release. Collecting that set also deduplicates the original rows.
    Most sales have no changes or duplicates; these have a single version and skip the shuffle.
    """
    changes = latest_per_key(
        valid_changes(updates), [*SALE_KEY, "release_date"], ["change_id"]
    )
    base_sales = raw_sales.select(*SALE_COLUMNS).withColumn("is_deleted", lit(False))
    value_columns = base_sales.drop(*SALE_KEY).columns
    event = struct(col("release_date").alias("valid_from"), "change_id", *value_columns)

    def with_valid_to(event: Column, index: Column) -> Column:
        return event.withField("valid_to", get("events", index + 1)["valid_from"])

    versions = F.filter(
        transform("events", with_valid_to), lambda event: ~event["is_deleted"]
    )
    ids = base_sales.select(*SALE_KEY).union(valid_changes(updates).select(*SALE_KEY))
    duplicate_key_filter = KeyScreen.of_repeats(ids, SALE_KEY)
    unchanged = duplicate_key_filter.failing(base_sales).withColumn(
        "version_no", lit(1)
    )
    return (
        duplicate_key_filter.passing(base_sales)
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(*SALE_KEY)
        .agg(sort_array(collect_set(event)).alias("events"))
        .select(*SALE_KEY, posexplode(versions).alias("place", "version"))
        .select(*SALE_KEY, "version.*", (col("place") + 1).alias("version_no"))
        .unionByName(unchanged, allowMissingColumns=True)
        .drop("is_deleted")
    )


def union_published_sales(raw_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Union raw sales with valid inserts and updates, without deduplicating or shuffling."""
    upserts = valid_changes(updates).filter(~col("is_deleted"))
    return raw_sales.select(*SALE_COLUMNS).union(upserts.select(*SALE_COLUMNS))


def get_register_as_of(versions: DataFrame, release_date: date) -> DataFrame:
    """Return the raw sales as of the given release, including its changes."""
    return versions.filter(_is_valid_on(lit(release_date))).select(*SALE_COLUMNS)


def get_release_dates(updates: DataFrame) -> list[date]:
    """Return the sorted distinct release dates. At most one per day is collected to the driver."""
    return sorted(
        row.release_date for row in updates.select("release_date").distinct().collect()
    )


def summarize_by_release(
    versions: DataFrame,
    releases: Sequence[date],
    market: Market,
    rules: Rules = DEFAULT_RULES,
    published: DataFrame | None = None,
) -> DataFrame:
    """Return the regional discount summary as of each release.

    To avoid repricing the register for every release, each sale version is linked once, and each
    resale is priced per range of releases in which its previous sale and leg are unchanged. For
    most resales, that range covers all releases. Each release then aggregates the ranges
    containing it.

    Only addresses with a potentially forced sale are linked. They are found in ``published`` (the
    ``union_published_sales`` output for the same inputs) or, if omitted, by rereading ``versions``.
    """
    release_dates = lit(sorted(releases)).cast("array<date>")

    def count_releases_before(column: str) -> Column:
        return when(
            col(column).isNotNull(),
            size(F.filter(release_dates, lambda d: d < col(column))),
        )

    sales = clean_sales(versions).select(
        *_LEG_ATTRIBUTE_COLUMNS,
        coalesce(count_releases_before("valid_from"), lit(0)).alias(FIRST),
        (coalesce(count_releases_before("valid_to"), lit(len(releases))) - 1).alias(
            LAST
        ),
    )
    is_in_any_release = col(FIRST) <= col(LAST)
    sales = sales.filter(all_not_null(*ADDRESS_KEY) & is_in_any_release)
    # A malformed date must raise an error even if its address's history is filtered out.
    sales = with_costly_column(sales, "transfer_date", col("transfer_date"))
    cleaned_published = None if published is None else clean_sales(published)
    sales = stage(prefilter_histories(sales, among=cleaned_published), "versions")
    resales = _build_resale_history(sales, market, rules)
    if rules.needs_sale_count:
        resales = _filter_by_min_sales(resales, sales, rules)

    resale_count = col("resale_count")
    weighted_means = [
        (F.sum(resale_count * col(name)) / F.sum(resale_count)).alias(name)
        for name in ("discount", "discount_conservative")
    ]
    return (
        summarize_discounts(resales, by=["region", FIRST, LAST])
        .withColumn("edition", explode(editions()))
        .groupBy(get(release_dates, "edition").alias("release_date"), "region")
        .agg(F.sum(resale_count).alias("resale_count"), *weighted_means)
    )


def _build_resale_history(sales: DataFrame, market: Market, rules: Rules) -> DataFrame:
    pairs = lag_over_editions(sales, ADDRESS_KEY, HISTORY_ORDER, wanted=is_forced())
    pairs = stage(pairs.filter(col("previous.ppd_category") == ORDINARY), "pairs")
    purchase_legs = pairs.select(
        *(f"previous.{name}" for name in _LEG_ATTRIBUTE_COLUMNS), FIRST, LAST
    )
    purchase_legs = purchase_legs.withColumn("ppd_category_lead", lit(FORCED))
    lag_columns = [
        col("previous")[name].alias(f"{name}_lag") for name in PAIRING_COLUMNS
    ]
    months = whole_months_between(col("previous.transfer_date"), col("transfer_date"))
    resale_legs = pairs.select(
        *sales.columns, *lag_columns, months.alias("months_since_last_sale")
    )
    legs = resale_legs.drop("full_address_lag").unionByName(
        purchase_legs, allowMissingColumns=True
    )
    legs = market.join(legs.filter(is_eligible(replace(rules, min_sales=2))), rules)

    legs = stage(legs.filter("is_indexed"), "legs")
    resales = lag_over_editions(
        legs, ADDRESS_KEY, HISTORY_ORDER, wanted=is_resale_leg()
    )
    index_columns = {
        "hpi_lag": col("previous.hpi"),
        "index_source_id": col("previous.transaction_id"),
    }
    return with_discounts(resales.withColumns(index_columns), rules)


def _filter_by_min_sales(
    resales: DataFrame, sales: DataFrame, rules: Rules
) -> DataFrame:
    """Return each resale once per release where its address has at least ``rules.min_sales`` sales."""
    join_keys = [*ADDRESS_KEY, "edition"]
    range_counts = sales.groupBy(*ADDRESS_KEY, FIRST, LAST).count()
    sale_counts = (
        range_counts.withColumn("edition", explode(editions()))
        .groupBy(*join_keys)
        .sum("count")
    )
    eligible_keys = sale_counts.filter(col("sum(count)") >= rules.min_sales).select(
        *join_keys
    )
    exploded_resales = resales.withColumn("edition", explode(editions()))
    eligible_resales = Dimension.computed(eligible_keys, join_keys).join(
        exploded_resales, "left_semi", costly=True
    )
    return eligible_resales.withColumns({FIRST: col("edition"), LAST: col("edition")})


def _is_valid_on(as_of_date: Column) -> Column:
    start = col("valid_from")
    end = col("valid_to")
    return (start.isNull() | (start <= as_of_date)) & (
        end.isNull() | (as_of_date < end)
    )
