"""Clean raw sales and link each to the previous and next sale at the same address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when

from undersold.functions.dates import parse_sale_date, whole_months_between
from undersold.functions.text import (
    address_key,
    decode_property_type,
    parse_yes_flag,
    strip_braces,
)
from undersold.operators.frames import require_columns
from undersold.operators.windows import SplitWindow
from undersold.sources.schemas import SALE_COLUMNS

# Components of the address key, in order. County is excluded.
ADDRESS_PARTS = (
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "postcode",
)

ADDRESS_KEY = ("full_address",)
HISTORY_ORDER = ("transfer_date", "transaction_id")

# Columns required for pairing and pricing. Selecting them early reduces shuffle size.
PAIRING_COLUMNS = (
    "transaction_id",
    "full_address",
    "transfer_date",
    "price",
    "ppd_category",
)
PRICING_COLUMNS = (
    *PAIRING_COLUMNS,
    "postcode",
    "district",
    "property_type",
    "tenure",
    "new_build",
)

HISTORY_COLUMNS = (
    "transfer_date_lag",
    "ppd_category_lag",
    "price_lag",
    "ppd_category_lead",
    "no_of_times_sold",
    "months_since_last_sale",
)

_PARSERS = {
    "transaction_id": strip_braces,
    "transfer_date": parse_sale_date,
    "property_type": decode_property_type,
    "new_build": parse_yes_flag,
}
_PASSTHROUGH_COLUMNS = ("price", "town_city")


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Parse and lowercase the 16 sale columns, and add the ``full_address`` key.

    Values are not trimmed, no rows are dropped and extra columns pass through. A malformed date
    fails the job.
    """
    require_columns(raw_sales, SALE_COLUMNS, "raw sales")
    cleaned_columns = {
        name: _PARSERS.get(name, lower)(col(name))
        for name in SALE_COLUMNS
        if name not in _PASSTHROUGH_COLUMNS
    }
    cleaned_columns["full_address"] = address_key([col(part) for part in ADDRESS_PARTS])
    return raw_sales.withColumns(cleaned_columns)


def deduplicate_sales(sales: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``transaction_id`` and the given columns, and drop duplicate rows."""
    return sales.select("transaction_id", *columns).distinct()


def link_history(
    sales: DataFrame,
    keys: Sequence[str] = ADDRESS_KEY,
    looks_ahead: Column | None = None,
    addressed_only: bool = False,
) -> DataFrame:
    """Add lag and lead columns from adjacent sales at the same address, in ``HISTORY_ORDER``.

    Each non-key column gets a ``_lag`` column with the previous sale's value; Spark prunes the
    unused ones. Also adds the next sale's category, the address's sale count and the whole
    months since the previous sale. Sales with a null address have no history.

    Args:
        sales: Cleaned sales. Duplicate rows count as separate sales.
        keys: Partition keys: ``full_address``, plus any columns that distinguish registers.
        looks_ahead: See ``SplitWindow``. Setting it saves a scan and omits the sale count.
        addressed_only: Whether to drop sales with a null address before the shuffle.
    """
    has_address = col("full_address").isNotNull()
    sale_date = col("transfer_date")
    # The second condition is never true. It makes malformed dates fail even in dropped rows.
    row_filter = has_address | (sale_date < sale_date) if addressed_only else None
    window = SplitWindow(
        sales, keys, HISTORY_ORDER, looks_ahead=looks_ahead, needed=row_filter
    )
    offset_columns = {
        f"{name}_lag": window.lag(name) for name in sales.columns if name not in keys
    }
    offset_columns["ppd_category_lead"] = window.lead("ppd_category")

    columns = {name: when(has_address, value) for name, value in offset_columns.items()}
    if looks_ahead is None:
        columns["no_of_times_sold"] = when(has_address, window.group_count()).otherwise(
            0
        )
    months_held = whole_months_between(col("transfer_date_lag"), col("transfer_date"))
    return window.with_columns(columns).withColumn(
        "months_since_last_sale", months_held
    )


def link_previous_sale(sales: DataFrame) -> DataFrame:
    """Apply ``link_history`` without lookahead, for callers that need only the previous sale."""
    return link_history(sales, looks_ahead=lit(False)).drop("ppd_category_lead")


def is_first_occurrence() -> Column:
    """Check that a linked sale is not a duplicate of the previous row, by transaction ID."""
    return ~col("transaction_id").eqNullSafe(col("transaction_id_lag"))
