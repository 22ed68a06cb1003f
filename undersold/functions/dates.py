"""Date parsing and calendar arithmetic, independent of the session's time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    least,
    lit,
    month,
    raise_error,
    trunc,
    unix_seconds,
    when,
    year,
)

_YEAR_MONTH = r"(?!0000)\d{4}-\d\d"
_SECONDS_PER_DAY = 86_400


def try_parse_sale_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd date before the first space, returning null if it is invalid."""
    return when(text.rlike(rf"^{_YEAR_MONTH}-\d\d(?: |\z)"), text.try_cast("date"))


def parse_sale_date(text: Column) -> Column:
    """Parse like ``try_parse_sale_date``, but raise on malformed text. Nulls are preserved."""
    error = raise_error(concat(lit("Malformed sale date: "), text))
    return when(text.isNotNull(), coalesce(try_parse_sale_date(text), error))


def parse_index_month(text: Column) -> Column:
    """Parse yyyy-MM as the first day of that month, returning null if it is invalid."""
    return when(text.rlike(rf"^{_YEAR_MONTH}\z"), text.try_cast("date"))


def month_key(date: Column) -> Column:
    """Truncate a date to its month, the join key between sales and the monthly index."""
    return trunc(date, "month")


def month_number(date: Column) -> Column:
    """Return a sequential month number, where consecutive months differ by one."""
    return year(date) * 12 + month(date)


def whole_months_between(start_date: Column, end_date: Column) -> Column:
    """Count the completed months from ``start_date`` to ``end_date``.

    The monthly anniversary is clamped to the end of a short month, so 2014-01-30 to 2015-02-28
    is 13 months. Spark's ``months_between`` and ``timestampdiff`` both give 12 whole months.
    """
    months = month_number(end_date) - month_number(start_date)
    anniversary_day = least(dayofmonth(start_date), dayofmonth(last_day(end_date)))
    return months - (anniversary_day > dayofmonth(end_date)).cast("int")


def whole_years(months: Column) -> Column:
    """Convert months to completed years."""
    return floor(months / 12).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
