"""Build the monthly house price index from stored index service responses.

Months can be refetched and revised, so records are deduplicated to the latest per region and
month. That record is kept as is: its nulls are not filled from older records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    map_filter,
    map_keys,
    struct,
    transform_values,
    when,
)

from undersold.functions.dates import parse_index_month
from undersold.functions.text import uri_last_segment
from undersold.operators.frames import (
    collect_distinct_names,
    latest_per_key,
    require_columns,
    with_costly_column,
)
from undersold.plans.enrich import INDEX_KEY
from undersold.session import materialize
from undersold.sources.json_records import number_value, parse_records, string_value
from undersold.sources.schemas import INDEX_NAMESPACE

# Sort order for deduplication: later records override earlier ones.
FETCH_ORDER = ("fetched_at", "payload_id", "position")

# Flattened field names of an index record, and the series columns they map to.
_MONTH_FIELD = f"{INDEX_NAMESPACE}refMonth_@value"
_REGION_FIELD = f"{INDEX_NAMESPACE}refRegion_@id"
_LEVEL_FIELD = f"{INDEX_NAMESPACE}housePriceIndex"
STANDARD_SERIES = {
    "hpi": [_LEVEL_FIELD],
    "hpi_detached": [f"{_LEVEL_FIELD}Detached"],
    "hpi_semidetached": [f"{_LEVEL_FIELD}SemiDetached"],
    "hpi_terraced": [f"{_LEVEL_FIELD}Terraced"],
    "hpi_flatmaisonette": [f"{_LEVEL_FIELD}FlatMaisonette"],
    "hpi_newbuild": [f"{_LEVEL_FIELD}NewBuild"],
}
_SEASONALLY_ADJUSTED = "hpi_sa"

# Maps each column to its source fields. Fields that differ only in case share a column.
Series = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Period:
    """An inclusive range of index months."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )


STUDY_PERIOD = Period(date(1996, 1, 1), date(2019, 12, 1))


def index_records(payloads: DataFrame) -> DataFrame:
    """Parse payloads into records with ``region``, ``index_month`` and ``levels``.

    ``levels`` maps each series field to a double, or null unless it is a number or numeric string.
    Rejected payloads are also returned. ``problem`` is null for a valid record. Otherwise it holds
    the payload error or a record error: ``no_region``, ``no_month`` or ``bad_month``.
    """
    columns = ("payload_id", "fetched_at", "payload")
    require_columns(payloads, columns, "index responses")
    key = struct(
        uri_last_segment(string_value(col("fields")[_REGION_FIELD])).alias("region"),
        string_value(col("fields")[_MONTH_FIELD]).alias("month"),
    )
    region = col("key.region")
    month = parse_index_month(col("key.month"))
    record_error = (
        when(region.isNull(), "no_region")
        .when(col("key.month").isNull(), "no_month")
        .when(month.isNull(), "bad_month")
    )
    series = map_filter("fields", lambda field, _: field.startswith(_LEVEL_FIELD))
    return with_costly_column(
        parse_records(payloads.select(*columns)), "key", key
    ).select(
        *FETCH_ORDER,
        region.alias("region"),
        month.alias("index_month"),
        transform_values(series, lambda _, value: number_value(value)).alias("levels"),
        coalesce("problem", record_error).alias("problem"),
    )


def index_problems(records: DataFrame) -> DataFrame:
    """Return rejected payloads (with a null ``position``) and invalid records."""
    return records.filter(col("problem").isNotNull()).select(
        "payload_id", "position", "problem"
    )


def extract_index_levels(records: DataFrame) -> DataFrame:
    """Return the valid records with one column per standard series."""
    valid_records = records.filter(col("problem").isNull())
    return valid_records.select(
        *INDEX_KEY, *FETCH_ORDER, *_level_columns(STANDARD_SERIES)
    )


def get_latest_levels(
    records: DataFrame, series: Series | None = STANDARD_SERIES, any_case: bool = False
) -> DataFrame:
    """Return the latest valid record per region and month, with ``FETCH_ORDER`` and ``series``.

    If ``series`` is None, select the standard series and any others found in the latest records,
    except the seasonally adjusted one. Superseded records add no columns. In that mode,
    ``any_case`` also matches the field suffixes of standard series case-insensitively.
    """
    latest = latest_per_key(
        records.filter(col("problem").isNull()), INDEX_KEY, FETCH_ORDER
    )
    if series is None:
        latest = materialize(latest)
        series = _discover_series(latest, any_case)
    return latest.select(*INDEX_KEY, *FETCH_ORDER, *_level_columns(series))


def filter_index(
    index: DataFrame, period: Period | None, regions: Sequence[str] | None = None
) -> DataFrame:
    """Filter the index by period and regions. Pass None to skip either filter."""
    if period is not None:
        index = index.filter(col("index_month").between(period.start, period.end))
    if regions is not None:
        index = index.filter(col("region").isin(list(regions)))
    return index


def prepare_index(
    payloads: DataFrame,
    period: Period | None = STUDY_PERIOD,
    regions: Sequence[str] | None = None,
    series: Series | None = None,
    any_case: bool = False,
) -> DataFrame:
    """Build the index from raw responses with ``get_latest_levels``, defaulting to all series."""
    records = filter_index(index_records(payloads), period, regions)
    return get_latest_levels(records, series, any_case).drop(*FETCH_ORDER)


def _discover_series(records: DataFrame, any_case: bool) -> Series:
    series = dict(STANDARD_SERIES)
    excluded_columns = {_SEASONALLY_ADJUSTED, *(() if any_case else STANDARD_SERIES)}
    for field in collect_distinct_names(records.select(explode(map_keys("levels")))):
        suffix = field.removeprefix(_LEVEL_FIELD)
        column = f"hpi_{suffix.lower()}"
        if suffix and column not in excluded_columns:
            series[column] = [*series.get(column, ()), field]
    return series


def _level_columns(series: Series) -> list[Column]:
    return [
        coalesce(*map(col("levels").getItem, fields)).alias(name)
        for name, fields in series.items()
    ]
