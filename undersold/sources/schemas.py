"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw sale columns, in the order they appear in the register's CSV files.
SALE_COLUMNS = (
    "transaction_id",
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "new_build",
    "tenure",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category",
    "record_status",
)

SALES_SCHEMA = StructType(
    [
        StructField(name, LongType() if name == "price" else StringType())
        for name in SALE_COLUMNS
    ]
)

SALE_UPDATES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("release_date", DateType()),
        StructField("received_at", TimestampType()),
        *SALES_SCHEMA,
    ]
)

DELIVERY_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)

PAYLOADS_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("url", StringType()),
        StructField("payload", StringType()),
    ]
)

# The namespace prefix of the index service's field names.
INDEX_NAMESPACE = "ukhpi:"
