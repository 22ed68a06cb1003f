"""Helpers for comparing Spark results with the SQL definitions and with each other."""

import json
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from undersold.definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()

_JSON_COLUMNS = {"record", "list_json"}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(data_dir, DEFINITIONS.statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, in any row order and with doubles within tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring list element field names, which vary by engine."""
    return [
        (field.name, re.sub(r"<\w+: ", "<", str(field.type))) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name in table.column_names:
        values = table[name].to_pylist()
        if name in _JSON_COLUMNS:
            values = [text and json.dumps(json.loads(text)) for text in values]
        columns.append(values)
    sort_order = sorted(
        range(len(columns)), key=lambda i: table.schema[i].type == pa.float64()
    )
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in sort_order]
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
