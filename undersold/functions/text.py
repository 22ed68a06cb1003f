"""Text cleaning and key derivation for the sales register."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    substr,
    substring,
    substring_index,
    try_element_at,
    when,
)

from undersold.functions.nulls import all_not_null

# Maps the register's property type codes to their names.
PROPERTY_TYPES = {
    "d": "detached",
    "s": "semi-detached",
    "t": "terraced",
    "f": "flat/maisonette",
    "o": "other",
}

UNKNOWN_REGION = "unknown"


def strip_braces(text: Column) -> Column:
    """Remove at most one leading ``{`` and one trailing ``}``."""
    leading = text.startswith("{").cast("int")
    trailing = text.endswith("}").cast("int")
    # A brace is one byte, so slice by bytes to avoid counting the characters of every id.
    stripped = substr(
        text.cast("binary"), leading + 1, octet_length(text) - leading - trailing
    )
    return stripped.cast("string")


def decode_property_type(code: Column) -> Column:
    """Map a case-insensitive property type code to its name, or null if it is unknown."""
    names = create_map(
        *(lit(text) for entry in PROPERTY_TYPES.items() for text in entry)
    )
    return try_element_at(names, lower(code))


def parse_yes_flag(text: Column) -> Column:
    """Return true for ``y`` or ``Y`` and false for other text. Nulls are preserved."""
    return text.isin("y", "Y")


def try_parse_price(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("long"))


def parse_price(text: Column) -> Column:
    """Parse like ``try_parse_price``, but raise on malformed text. Empty strings become null."""
    error = raise_error(concat(lit("Malformed sale price: "), text))
    return when(text != "", coalesce(try_parse_price(text), error))


def try_parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null unless the entire string matches."""
    pattern = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
    return when(text.rlike(pattern), text.try_cast("double"))


def address_key(parts: Sequence[Column], separator: str = ", ") -> Column:
    """Concatenate the address parts into a lowercase key.

    Empty parts keep their position. The key is null if any part is null, because an incomplete
    address can't be distinguished from its neighbours.
    """
    # Unlike a plain concat, this lets Spark null-check the key without building it.
    return when(all_not_null(*parts), lower(concat_ws(separator, *parts)))


def postcode_prefix(postcode: Column, length: int = 2) -> Column:
    """Return the first ``length`` characters of a postcode, without validation."""
    return substring(postcode, 1, length)


def postcode_letters(postcode: Column) -> Column:
    """Extract the leading letters of a lowercase postcode, or an empty string if it has none."""
    return regexp_extract(postcode, "^[a-z]*", 0)


def region_or_unknown(country: Column) -> Column:
    """Return the country as the sale's region, defaulting to ``unknown`` if it is null."""
    return coalesce(country, lit(UNKNOWN_REGION))


def uri_last_segment(uri: Column) -> Column:
    """Return the text after the last slash, or the entire string if it has no slash."""
    return substring_index(uri, "/", -1)
