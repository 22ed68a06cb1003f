"""Readers and loaders for the headerless 16-column sales CSV.

A field is either unquoted or fully enclosed in double quotes, with inner quotes escaped by
doubling. A quoted empty field is an empty string and an unquoted one is null; the difference
matters because only a null invalidates the address key.

There are two entry points. ``read_sales_csv`` reads a register that is expected to be well
formed, and fails otherwise. ``load_deliveries`` validates each line and quarantines the
malformed ones, which requires stricter quote handling than Spark's CSV parser provides.
"""

import re
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from undersold.functions.dates import parse_sale_date, try_parse_sale_date
from undersold.functions.text import parse_price, try_parse_price
from undersold.operators.frames import spread, with_costly_column
from undersold.rules import FORCED
from undersold.sources.schemas import DELIVERY_LINES_SCHEMA, SALE_COLUMNS, SALES_SCHEMA

LOADED = "loaded"
QUARANTINED = "quarantined"

# Each match is anchored to the end of the previous one, so splitting stops at invalid quoting.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
# Spark reads quoted and unquoted empty fields as null unless nullValue is set to another string.
_UNUSED_NULL_MARKER = "\x00null\x00"

_LOAD_SCHEMA = StructType(
    [
        *DELIVERY_LINES_SCHEMA,
        *SALES_SCHEMA,
        StructField("reason", StringType()),
        StructField("outcome", StringType()),
    ]
)


class DeliveryLoad(NamedTuple):
    """The output tables of a load. Both include each row's source ``file_name``."""

    sales: DataFrame
    quarantine: DataFrame


def read_sales_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read sales CSV files as raw sales, failing on a malformed record or price.

    Args:
        spark: The Spark session.
        path: A file, directory or glob pattern.
        multi_line: Whether quoted fields may contain line breaks. Multiline files are not
            splittable, so each is read by a single task.
    """
    # With column pruning enabled, the parser doesn't detect records with the wrong field count.
    raw_sales = spark.read.option("columnPruning", False).csv(
        path,
        schema=StructType([StructField(name, StringType()) for name in SALE_COLUMNS]),
        escape='"',
        nullValue=_UNUSED_NULL_MARKER,
        multiLine=multi_line,
        mode="FAILFAST",
    )
    return raw_sales.withColumn("price", parse_price(col("price")))


def read_delivery_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the delivery files at ``path`` as one ``file_name``, ``line_text`` row per line.

    ``file_name`` is relative to the input directory, so files with the same name in different
    subdirectories stay distinct. Part files in a Spark partition directory ``file_name=NAME``
    are treated as one delivery.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _delivery_name(spark, path).alias("file_name"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each valid ``line_text`` into the 16 sale columns, or set a rejection ``reason``.

    The reason is the first failed check among ``blank``, ``quoting``, ``field_count``, ``price``
    and ``date``. Supports both batch and streaming DataFrames.
    """
    line = col("line_text")
    fields = col("_fields")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted = when(array_join("_split", ",") == line, transform("_split", _unquote))

    price, date = (
        get(fields, SALE_COLUMNS.index(name)) for name in ("price", "transfer_date")
    )
    reason = (
        when(line == "", "blank")
        .when(fields.isNull(), "quoting")
        .when(size(fields) != len(SALE_COLUMNS), "field_count")
        .when((price != "") & try_parse_price(price).isNull(), "price")
        .when(date.isNotNull() & try_parse_sale_date(date).isNull(), "date")
    )
    return (
        lines.transform(with_costly_column, "_split", raw_fields)
        .transform(with_costly_column, "_fields", unquoted)
        .withColumn("reason", reason)
        .withColumn("_fields", when(col("reason").isNull(), fields))
        .withColumns({name: get(fields, i) for i, name in enumerate(SALE_COLUMNS)})
        .withColumn("price", try_parse_price(col("price")))
        .drop("_split", "_fields")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with its ``reason``."""
    return (
        validate_lines(spread(lines))
        .filter(col("reason").isNotNull())
        .drop(*SALE_COLUMNS)
    )


def route_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Validate lines and add an ``outcome`` partition column, so one write fills both tables."""
    is_valid = col("reason").isNull()
    message = format_string(
        "Broken line in %s (%s): %s", "file_name", "reason", "line_text"
    )
    invalid_outcome = raise_error(message) if strict else lit(QUARANTINED)
    return validate_lines(lines).withColumns(
        {
            "outcome": when(is_valid, LOADED).otherwise(invalid_outcome),
            "line_text": when(~is_valid, col("line_text")),
        }
    )


def load_deliveries(lines: DataFrame, path: str, strict: bool = False) -> DeliveryLoad:
    """Write valid lines as a typed table and quarantine invalid ones, in a new directory.

    With ``strict``, an invalid line fails the load instead, and nothing is committed.
    """
    route_lines(spread(lines), strict).write.partitionBy("outcome").parquet(path)
    return read_load(lines.sparkSession, path)


def read_load(spark: SparkSession, path: str) -> DeliveryLoad:
    """Read the sales and quarantine tables written by a batch or streaming load."""
    df = spark.read.schema(_LOAD_SCHEMA).parquet(path)
    return DeliveryLoad(
        sales=df.filter(col("outcome") == LOADED).select("file_name", *SALE_COLUMNS),
        quarantine=df.filter(col("outcome") == QUARANTINED).select(
            "line_id", "file_name", "reason", "line_text"
        ),
    )


def summarize_deliveries(load: DeliveryLoad) -> DataFrame:
    """Return the loaded, rejected and category b line counts and the sale date range per file."""
    sale_date = parse_sale_date(col("transfer_date"))
    return (
        load.sales.unionByName(load.quarantine, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(col("reason").isNull()).alias("loaded_count"),
            count("reason").alias("rejected_count"),
            count_if(lower("ppd_category") == FORCED).alias("b_count"),
            F.min(sale_date).alias("first_date"),
            F.max(sale_date).alias("last_date"),
        )
    )


def _delivery_name(spark: SparkSession, path: str) -> Column:
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root)
    root_parts = takewhile(
        re.compile(r"[^*?\[{]*").fullmatch, root.toUri().getPath().split("/")
    )
    relative_pattern = (
        rf"^[^/]*+(?://[^/]*+)?+(?:[^/]*+/){{0,{len(list(root_parts))}}}+(.*)"
    )
    relative_path = _unescape(
        regexp_extract("_metadata.file_path", relative_pattern, 1)
    )
    partition_value = _unescape(
        regexp_extract(relative_path, "(?:^|/)file_name=([^/]+)/", 1)
    )
    return when(partition_value != "", partition_value).otherwise(relative_path)


def _unescape(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _unquote(field: Column) -> Column:
    inner = substr(field.cast("binary"), lit(2), octet_length(field) - 2).cast("string")
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
