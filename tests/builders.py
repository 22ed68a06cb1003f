"""Builders for small test input tables. All sales, addresses and index levels are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from undersold.functions.pricing import INDEX_SERIES
from undersold.sources import schemas

INDEX_SCHEMA = "index_month date, region string, " + ", ".join(
    f"{name} double" for name in INDEX_SERIES
)
AREAS_SCHEMA = "postcode_area string, postcode_area_name string, country string"
PAGES_SCHEMA = "page_id long, fetched_at timestamp, url string, html string"

SCHEMAS = {
    "price_paid": schemas.SALES_SCHEMA,
    "price_paid_updates": schemas.SALE_UPDATES_SCHEMA,
    "price_paid_csv": schemas.DELIVERY_LINES_SCHEMA,
    "hpi_payloads": schemas.PAYLOADS_SCHEMA,
    "postcode_pages": PAGES_SCHEMA,
    "hpi_monthly": INDEX_SCHEMA,
    "postcode_areas": AREAS_SCHEMA,
}

_ids = count(1)


def arrow(rows: Iterable[dict | tuple], schema: str | StructType) -> pa.Table:
    """Create an Arrow table from dict or tuple rows."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, rows: Iterable, schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from dict or tuple rows."""
    return spark.createDataFrame(arrow(rows, schema))


def write_tables(output_dir: Path, **rows_by_table: Iterable) -> str:
    """Write each named input table as Parquet and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(arrow(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_sale(
    category: str | None, day: str | None, price: int | None, **overrides: object
) -> dict:
    """Build a raw sale record with a unique ID, defaulting to the same detached house."""
    return {
        "transaction_id": f"{{T-{next(_ids):06d}}}",
        "price": price,
        "transfer_date": day and f"{day} 00:00",
        "postcode": "LS1 1AA",
        "property_type": "D",
        "new_build": "N",
        "tenure": "F",
        "paon": "1",
        "saon": "",
        "street": "MILL LANE",
        "locality": "",
        "town_city": "TESTON",
        "district": "NORTH",
        "county": "TESTSHIRE",
        "ppd_category": category,
        "record_status": "A",
    } | overrides


def change(change_id: int, month: int, status: str | None, row: dict) -> dict:
    """Build a sale change record, released and received in the given month of 2022."""
    return row | {
        "change_id": change_id,
        "release_date": date(2022, month, 28),
        "received_at": datetime(2022, month, 28, 9, tzinfo=UTC),
        "record_status": status,
    }


def csv_line(row: dict) -> str:
    """Serialize a raw sale in the source CSV format: values quoted, nulls empty and unquoted."""
    values = (row[name] for name in schemas.SALE_COLUMNS)
    return ",".join(
        "" if v is None else '"' + str(v).replace('"', '""') + '"' for v in values
    )


def make_index_record(region: str, month: str, level: object, **series: object) -> dict:
    """Build a house price index API record for one region and month."""
    return {
        "ukhpi:refMonth": {"@value": month},
        "ukhpi:refRegion": {"@id": f"https://index.example/region/{region}"},
        "ukhpi:housePriceIndex": [level],
        **{
            f"ukhpi:housePriceIndex{suffix}": [value]
            for suffix, value in series.items()
        },
    }


def document(document_id: int, day: int, content: object) -> tuple:
    """Build a response or page row fetched on ``day`` of January 2023. Strings are stored as is."""
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return document_id, datetime(2023, 1, day, tzinfo=UTC), "https://site.example", text


def make_html_table(*rows: Iterable[str]) -> str:
    """Render the rows as a minimal HTML table."""
    html_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in html_rows) + "</table>"
