"""Test sales CSV ingestion. The malformed lines are synthetic."""

import csv
import random

import pytest

from tests.builders import csv_line, create_df, make_sale
from undersold.sources.sales_csv import (
    validate_lines,
    load_deliveries,
    read_delivery_lines,
    read_sales_csv,
)
from undersold.sources.schemas import SALE_COLUMNS

EDGE_CASE_SALES = [
    make_sale(
        "A", "2010-01-15", 2**40, saon="", locality=None, street='THE "OLD", MILL'
    ),
    make_sale("b", None, None, paon=" 1 ", saon="\\N", street="BACK\\", county='"'),
    make_sale("A", "2010-01-15", -1, town_city="ŴYRE", record_status=None),
]
VALID_LINE = csv_line(make_sale("A", "2010-01-15", 100_000))


def as_dicts(df):
    return [row.asDict() for row in df.orderBy("transaction_id").collect()]


def test_csv_round_trip_distinguishes_empty_string_from_null(spark, tmp_path):
    path = tmp_path / "register.csv"
    path.write_text("\n".join(map(csv_line, EDGE_CASE_SALES)), encoding="utf-8")
    assert as_dicts(read_sales_csv(spark, str(path))) == EDGE_CASE_SALES


def test_read_sales_csv_supports_multiline_fields(spark, tmp_path):
    rows = [*EDGE_CASE_SALES, make_sale("A", "2010-01-15", 1, street="MILL\nLANE")]
    path = tmp_path / "register.csv"
    path.write_text("\n".join(map(csv_line, rows)), encoding="utf-8")
    assert as_dicts(read_sales_csv(spark, str(path), multi_line=True)) == rows


def test_validate_lines_reports_first_failure_reason(spark):
    reasons = {
        VALID_LINE: None,
        VALID_LINE.replace('"', ""): None,
        VALID_LINE.replace('"100000"', '""'): None,
        VALID_LINE.replace("MILL LANE", 'a""' * 20_000): None,
        "," * 15: None,
        "": "blank",
        VALID_LINE[:-1]: "quoting",
        VALID_LINE.replace('"D"', 'D"'): "quoting",
        VALID_LINE.replace('"D"', ' "D"'): "quoting",
        VALID_LINE.replace("MILL LANE", 'MILL \\"LANE'): "quoting",
        " ": "field_count",
        VALID_LINE + ",": "field_count",
        VALID_LINE.replace("100000", "POA").replace("01-15", "02-30"): "price",
        VALID_LINE.replace("100000", str(2**63)): "price",
        VALID_LINE.replace("01-15", "02-30"): "date",
        VALID_LINE.replace("2010-01-15 00:00", ""): "date",
    }
    validated = validate_lines(
        create_df(spark, [(line,) for line in reasons], "line_text string")
    )
    assert dict(validated.select("line_text", "reason").collect()) == reasons


def test_validate_lines_matches_strict_csv_parser_on_fuzzed_input(spark):
    def parse_strict(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        # csv.reader accepts quotes inside unquoted fields, so check each field against the raw line.
        remaining, values = line + ",", []
        for field in fields:
            is_quoted = remaining.startswith('"')
            if not is_quoted and '"' in field:
                return None
            values.append(field if is_quoted else field or None)
            remaining = remaining[len(field) + 1 + is_quoted * (2 + field.count('"')) :]
        return values

    rng = random.Random(6)
    lines = set()
    for _ in range(3_000):
        characters = list(VALID_LINE)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(VALID_LINE.index('"LS1'), len(characters))
            characters[position] = rng.choice(["", '"', '""', ",", "\\", " ", "é"])
        lines.add("".join(characters))

    for row in validate_lines(
        create_df(spark, [(line,) for line in lines], "line_text string")
    ).collect():
        fields = parse_strict(row.line_text)
        if fields and len(fields) == 16:
            assert [row.reason, *(row[name] for name in SALE_COLUMNS[3:])] == [
                None,
                *fields[3:],
            ]
        else:
            assert row.reason == ("field_count" if fields else "quoting")


def test_deliveries_are_split_into_sales_and_quarantine(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "one.csv").write_bytes(
        "\r\n".join(map(csv_line, EDGE_CASE_SALES)).encode()
    )
    (input_dir / "two.csv").write_text('\n"cut off\n')
    result = load_deliveries(
        read_delivery_lines(spark, str(input_dir)), str(tmp_path / "load")
    )

    assert as_dicts(result.sales) == [
        {"file_name": "one.csv", **row} for row in EDGE_CASE_SALES
    ]
    assert sorted(result.quarantine.drop("line_id").collect()) == [
        ("two.csv", "blank", ""),
        ("two.csv", "quoting", '"cut off'),
    ]


def test_strict_load_fails_and_commits_nothing(spark, tmp_path):
    rows = [("one.csv", VALID_LINE), ("two.csv", "x")]
    lines = create_df(spark, rows, "file_name string, line_text string")
    with pytest.raises(Exception, match=r"Broken line in two.csv \(field_count\)"):
        load_deliveries(lines, str(tmp_path / "load"), strict=True)
    assert not list((tmp_path / "load").glob("outcome=*"))
