"""Holding period reports: chains of quick resales and cumulative incidence of forced sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    product,
    sequence,
    struct,
)

from undersold.functions.dates import whole_months_between, whole_years
from undersold.functions.nulls import all_not_null
from undersold.operators.joins import Dimension
from undersold.operators.windows import SLICE, SplitWindow
from undersold.plans.eligibility import (
    held_longer_than,
    is_forced,
    is_ordinary,
    sold_since,
)
from undersold.plans.enrich import join_postcode_area
from undersold.plans.sales import (
    ADDRESS_KEY,
    HISTORY_ORDER,
    PAIRING_COLUMNS,
    is_first_occurrence,
    link_previous_sale,
)
from undersold.rules import DEFAULT_RULES, Rules


def find_quick_chains(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize each address's sales into chains with gaps of at most ``rules.min_months``.

    Chains are first aggregated within each history slice, reusing the existing partitioning. The
    window that merges them across slice boundaries then sees one row per chain and slice. Chains
    are more than the minimum holding period apart, so there are few such rows even for a hot key.
    """
    valid_sales = sales.filter(all_not_null("full_address", "transfer_date")).select(
        *PAIRING_COLUMNS
    )
    slice_window = Window.partitionBy("full_address", SLICE).orderBy(*HISTORY_ORDER)
    sale_struct = struct(*HISTORY_ORDER, "price")
    partial_chains = (
        link_previous_sale(valid_sales)
        .filter(is_first_occurrence())
        .withColumn(
            "gaps", count_if(held_longer_than(rules.min_months)).over(slice_window)
        )
        .groupBy("full_address", SLICE, "gaps")
        .agg(
            F.min(sale_struct).alias("first"),
            F.max(sale_struct).alias("last"),
            count("*").alias("sale_count"),
            count_if(is_forced()).alias("b_count"),
        )
        .filter((col("sale_count") > 1) | col(SLICE).isNotNull())
    )
    address_window = Window.partitionBy("full_address").orderBy(SLICE, "gaps")
    return (
        partial_chains.withColumn(
            "chain", count_if(col("gaps") > 0).over(address_window)
        )
        .groupBy("full_address", "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("b_count").alias("b_count"),
        )
        .filter(col("sale_count") > 1)
        .selectExpr(
            "first.transaction_id AS first_id",
            "full_address",
            "first.transfer_date AS first_date",
            "first.price AS first_price",
            "last.transaction_id AS last_id",
            "last.transfer_date AS last_date",
            "last.price AS last_price",
            "sale_count",
            "b_count",
        )
    )


def forced_incidence(
    sales: DataFrame, areas: Dimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the cumulative incidence of forced resale by years since an ordinary purchase.

    Uses the Aalen-Johansen estimator: other sales are a competing risk, and homes that are still
    held are right-censored at the latest date in the register.
    """
    duration_counts = (
        join_postcode_area(_holding_periods(sales, rules), areas, rules)
        .groupBy("region", "length")
        .agg(
            count("*").alias("holdings"),
            count_if("is_ended").alias("ended"),
            count_if(is_forced("_lead")).alias("forced"),
        )
    )
    is_final_year = (col("years_held") == col("length")).cast("int")
    life_table = (
        duration_counts.withColumn("years_held", explode(sequence(lit(0), "length")))
        .groupBy("region", "years_held")
        .agg(
            F.sum("holdings").alias("at_risk"),
            F.sum(is_final_year * col("forced")).alias("forced"),
            F.sum(is_final_year * (col("ended") - col("forced"))).alias("other_sales"),
        )
    )
    window = Window.partitionBy("region").orderBy("years_held")
    forced = col("forced")
    at_risk = col("at_risk")
    survival = product(1 - (forced + col("other_sales")) / at_risk).over(window)
    return (
        life_table.withColumn("survival", survival)
        .withColumn(
            "newly_forced", forced / at_risk * lag("survival", 1, 1.0).over(window)
        )
        .withColumn("forced_incidence", F.sum("newly_forced").over(window))
        .drop("newly_forced")
    )


def _holding_periods(sales: DataFrame, rules: Rules) -> DataFrame:
    """Return each ordinary purchase with its whole years held (``length``) and any next sale."""
    # Only later sales can end a holding period, so earlier ones can be dropped before the window.
    recent_sales = sales.filter(
        col("full_address").isNotNull() & sold_since(rules.forced_since)
    )
    window = SplitWindow(
        recent_sales.select(*ADDRESS_KEY, *HISTORY_ORDER, "postcode", "ppd_category"),
        ADDRESS_KEY,
        HISTORY_ORDER,
        looks_ahead=lit(True),
    )
    lead_columns = {
        f"{name}_lead": window.lead(name) for name in (*HISTORY_ORDER, "ppd_category")
    }
    is_last_occurrence = ~col("transaction_id").eqNullSafe(col("transaction_id_lead"))
    latest_date = recent_sales.agg(F.max("transfer_date")).scalar()
    return (
        window.with_columns(lead_columns)
        .filter(is_ordinary() & is_last_occurrence)
        .withColumn("end", coalesce("transfer_date_lead", latest_date))
        .withColumns(
            {
                "length": whole_years(
                    whole_months_between(col("transfer_date"), col("end"))
                ),
                "is_ended": col("transfer_date_lead").isNotNull(),
            }
        )
    )
