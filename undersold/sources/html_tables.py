"""Extract tables from a column of stored HTML pages.

Real-world HTML isn't valid XML: tag case varies, and rows and cells may be unclosed. Each page is
therefore stripped to its text and attribute-free table tags, then split on those tags, all with
Spark's regex functions. Only entity decoding runs in Python, as Spark has no built-in for it.
Nested tables and spanning cells get no special handling.
"""

import html
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

from undersold.operators.frames import spread
from undersold.session import register_module_by_value, stage, configure_text_batch_size
from undersold.sources.extraction import ExtractionResult

register_module_by_value(__name__)

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_TABLE_TAGS = "table|caption|thead|tbody|tfoot|tr|th|td"
# Matches comments, scripts and all tags. Groups 2 and 3 capture a table tag without attributes.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|(</?(?:{_TABLE_TAGS}))(?=[\s/>]){_ATTRIBUTES_PATTERN}(>)"
    rf"|<[/!?]?[a-z]{_ATTRIBUTES_PATTERN}(?:>|\z)"
)
_TABLE_PATTERN = r"(?is)<table>(.*?)(?:</table>|\z)"
_ROW_PATTERN = r"(?is)(?:<tr>|(?=<t[hd]>))(.*?)(?=</?(?:tr|thead|tbody|tfoot)>|\z)"
_CELL_PATTERN = r"(?is)<t[hd]>(.*?)(?=</?(?:th|td|caption|table)>|\z)"


def read_html_table(pages: DataFrame, index: int = 0) -> DataFrame:
    """Replace each page's ``html`` with the parsed table at ``index``, the first by default.

    ``header`` holds the cell text of the first row and ``rows`` that of the remaining rows.
    If the table doesn't exist, both are null and ``problem`` is ``null_page`` or ``no_table``.
    """
    configure_text_batch_size(pages.sparkSession)
    tables = _extract_all(
        regexp_replace("html", _MARKUP_PATTERN, "$2$3"), _TABLE_PATTERN
    )
    rows = _extract_all(get(tables, index), _ROW_PATTERN)
    parsed = spread(pages).withColumns(
        {
            "_is_null": col("html").isNull(),
            "_cells": transform(rows, lambda row: _extract_all(row, _CELL_PATTERN)),
        }
    )
    parsed = parsed.drop("html")
    cells = col("_cells")
    return (
        parsed.mapInArrow(_decode_entities, parsed.schema)
        .withColumn(
            "_cells",
            transform(cells, lambda row: transform(row, _normalize_whitespace)),
        )
        .withColumns(
            {
                "header": get(cells, 0),
                "rows": F.slice(cells, 2, array_size(cells)),
                "problem": when(col("_is_null"), "null_page").when(
                    cells.isNull(), "no_table"
                ),
            }
        )
        .drop("_is_null", "_cells")
    )


def extract_html_table(pages: DataFrame, index: int = 0) -> ExtractionResult:
    """Extract one row per page, table row and header cell, with 1-based row and column numbers.

    Short rows are padded with nulls, and cells beyond the header are dropped. Pages without the
    requested table are returned in ``problems``.
    """
    id_columns = pages.drop("html").columns
    tables = stage(read_html_table(pages, index), "html-tables")
    cells = (
        tables.select(
            *id_columns, "header", posexplode("rows").alias("row_place", "cells")
        )
        .select(
            *id_columns,
            "row_place",
            "cells",
            posexplode("header").alias("place", "header"),
        )
        .select(
            *id_columns,
            (col("row_place") + 1).alias("row_no"),
            (col("place") + 1).alias("column_no"),
            "header",
            get("cells", "place").alias("value"),
        )
    )
    return ExtractionResult(
        cells, tables.filter(col("problem").isNotNull()).select(*id_columns, "problem")
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 1)


def _normalize_whitespace(cell: Column) -> Column:
    """Collapse and trim whitespace, including non-breaking spaces; return null if empty."""
    return nullif(trim(regexp_replace(cell, r"(?U)\s+", " ")), lit(""))


def _decode_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        col_index = batch.schema.get_field_index("_cells")
        yield batch.set_column(
            col_index, batch.schema.field(col_index), _unescape(batch[col_index])
        )


def _unescape(values: pa.Array) -> pa.Array:
    """Decode HTML entities in nested lists of strings, skipping strings without an ampersand."""
    if pa.types.is_list(values.type):
        inner = _unescape(values.values)
        return pa.ListArray.from_arrays(
            values.offsets, inner, values.type, mask=values.is_null()
        )
    has_ampersand = pc.match_substring(values, "&")
    decoded = [html.unescape(text) for text in values.filter(has_ampersand).to_pylist()]
    return pc.replace_with_mask(values, has_ampersand, pa.array(decoded, values.type))
