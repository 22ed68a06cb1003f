"""Price index series selection and discount calculations.

Division by zero always returns null, because the index uses zeros as placeholders.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from undersold.rules import DEFAULT_RULES, Rules

# Index columns: the headline series, one per property type and one for new builds.
HEADLINE_SERIES = "hpi"
SERIES_BY_TYPE = {
    "detached": "hpi_detached",
    "semi-detached": "hpi_semidetached",
    "terraced": "hpi_terraced",
    "flat/maisonette": "hpi_flatmaisonette",
}
NEW_BUILD_SERIES = "hpi_newbuild"
INDEX_SERIES = (HEADLINE_SERIES, *SERIES_BY_TYPE.values(), NEW_BUILD_SERIES)


def pick_index_series(
    new_build: Column, property_type: Column, to_column: Callable[[str], Column] = col
) -> Column:
    """Select a sale's index series by precedence: new build, property type, then headline.

    ``to_column`` maps a series name to the result; pass ``F.lit`` to get the name itself.
    A null in the selected series is returned as is, with no fallback.
    """
    case_expr = when(new_build, to_column(NEW_BUILD_SERIES))
    for type_name, series in SERIES_BY_TYPE.items():
        case_expr = case_expr.when(property_type == type_name, to_column(series))
    return case_expr.otherwise(to_column(HEADLINE_SERIES))


def index_ratio(level: Column, previous_level: Column) -> Column:
    """Return the market growth factor between two index levels."""
    return try_divide(level, previous_level)


def positive_index_ratio(level: Column, previous_level: Column) -> Column:
    """Return ``index_ratio`` if both levels are positive, otherwise null."""
    return when((level > 0) & (previous_level > 0), index_ratio(level, previous_level))


def indexed_price(previous_price: Column, ratio: Column) -> Column:
    """Return the expected price: the previous price adjusted by the index ratio."""
    return previous_price * ratio


def discount(expected: Column, price: Column) -> Column:
    """Return the discount as a fraction of the expected price."""
    return try_divide(expected - price, expected)


def conservative_discount(
    expected: Column, price: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the discount after applying the haircut configured in ``rules``."""
    if rules.haircut_on == "expected":
        return discount(expected * (1 - rules.haircut), price)
    return discount(expected, price - expected * rules.haircut)
