"""Thresholds and options for the forced sale discount method."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

# Sale categories from the register, lowercased. Category b includes repossessions, but also
# buy-to-let and company purchases, so such a sale is only *possibly* forced.
ORDINARY = "a"
FORCED = "b"


@dataclass(frozen=True)
class Rules:
    """Configuration for sale eligibility and the discount calculation.

    The defaults reproduce the published method. The last three options each correct one of its
    known quirks; ``CORRECTED_RULES`` enables them all.

    Attributes:
        price_floor: Only sales above this price are included, which excludes nominal transfers.
        forced_since: The first date on which category b was recorded consistently.
        min_months: A resale's holding period must exceed this many whole months.
        min_sales: The minimum number of sales for an address to be included.
        excluded_type: The property type that has no index series of its own.
        haircut: The fraction of the expected price used to derive the conservative discount.
        area_match: ``"prefix"`` looks up a postcode's first two characters, which misses
            one-letter areas; ``"letters"`` looks up its leading letters.
        strict_pairs: Whether the previous price and the previous index level must come from
            the same sale.
        haircut_on: ``"price"`` subtracts the haircut from the price paid, increasing the
            discount; ``"expected"`` subtracts it from the expected price, reducing the discount.
    """

    price_floor: int = 10_000
    forced_since: date = date(2013, 10, 1)
    min_months: int = 12
    min_sales: int = 2
    excluded_type: str = "other"
    haircut: float = 0.05
    area_match: Literal["prefix", "letters"] = "prefix"
    strict_pairs: bool = False
    haircut_on: Literal["price", "expected"] = "price"

    def __post_init__(self) -> None:
        if self.area_match not in ("prefix", "letters"):
            raise ValueError(
                f"area_match must be 'prefix' or 'letters', not {self.area_match!r}"
            )
        if self.haircut_on not in ("price", "expected"):
            raise ValueError(
                f"haircut_on must be 'price' or 'expected', not {self.haircut_on!r}"
            )
        if not 0 <= self.haircut < 1:
            raise ValueError(
                f"haircut must be at least 0 and below 1, not {self.haircut}"
            )

    @property
    def needs_sale_count(self) -> bool:
        """Whether sales must be counted per address; a sale pair already implies at least two."""
        return self.min_sales > 2


DEFAULT_RULES = Rules()
CORRECTED_RULES = Rules(area_match="letters", strict_pairs=True, haircut_on="expected")
