"""Build the lookup from postcode area to country out of stored web pages.

Pages disagree, so an area is taken from the newest page that lists it, and there from its last
row. Headers and values are lower-cased, and the order of columns doesn't matter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    posexplode,
    replace,
    transform,
    when,
)

from undersold.operators.frames import (
    collect_distinct_names,
    latest_per_key,
    require_columns,
)
from undersold.plans.enrich import LOOKUP_COLUMNS
from undersold.session import materialize
from undersold.sources.html_tables import read_html_table

_EXCLUDED_HEADER = "postcode_area_name"


def area_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's first table and normalize its headers to column names.

    ``problem`` is null for a valid page; otherwise it is ``null_page``, ``no_table`` or
    ``missing_headers``.
    """
    columns = ("page_id", "fetched_at", "html")
    require_columns(pages, columns, "postcode pages")
    headers = transform("header", lambda text: replace(lower(text), lit(" "), lit("_")))
    num_missing = array_size(array_except(lit(list(LOOKUP_COLUMNS)), "header"))
    header_error = when(~num_missing.eqNullSafe(0), "missing_headers")
    return (
        read_html_table(pages.select(*columns))
        .withColumn("header", headers)
        .withColumn("problem", coalesce("problem", header_error))
    )


def page_problems(tables: DataFrame) -> DataFrame:
    """Return the ID and ``problem`` of each invalid page in an ``area_pages`` result."""
    return tables.filter(col("problem").isNotNull()).select("page_id", "problem")


def area_rows(tables: DataFrame) -> DataFrame:
    """Explode the valid ``area_pages`` tables into rows with a non-null ``postcode_area``."""
    return (
        tables.filter(col("problem").isNull())
        .select(
            "page_id",
            "fetched_at",
            "header",
            posexplode("rows").alias("row_no", "cells"),
        )
        .withColumn("postcode_area", _cell_value("postcode_area"))
        .filter(col("postcode_area").isNotNull())
    )


def get_latest_areas(tables: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return the latest row per ``postcode_area``, with ``country`` and the extra columns ``keys``.

    ``keys`` defaults to all other headers of the retained rows, except the area name. Pages
    with no retained rows add no columns.
    """
    latest = latest_per_key(
        area_rows(tables), ["postcode_area"], ["fetched_at", "page_id", "row_no"]
    )
    if keys is None:
        latest = materialize(latest)
        headers = latest.select(explode("header").alias("name"))
        keys = collect_distinct_names(
            headers.filter(~col("name").isin(*LOOKUP_COLUMNS, _EXCLUDED_HEADER))
        )
    return latest.select(
        "postcode_area", *(_cell_value(name).alias(name) for name in ("country", *keys))
    )


def prepare_lookup(pages: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Parse raw pages and build the lookup with ``get_latest_areas``."""
    return get_latest_areas(area_pages(pages), keys)


def _cell_value(header: str) -> Column:
    """Return the lowercased cell value under the first matching header, or null if absent."""
    return lower(get("cells", array_position("header", header).cast("int") - 1))
