"""Test that JSON responses are parsed in small batches. All responses are synthetic."""

import json
from datetime import date

import pyarrow as pa
import pytest

from tests.builders import (
    document,
    make_html_table,
    make_index_record,
    make_sale,
    write_tables,
)
from undersold.catalog import all_queries
from undersold.plans.run import run_discount_job
from undersold.sources import json_records, json_walk

RECORDS = [
    make_index_record("england", f"{year}-01", 100.0, Detached=100.0)
    for year in range(2006, 2016)
]
RESPONSE = json.dumps({"note": "x" * 50_000, "items": RECORDS})
NUM_RESPONSES = 60

READER_QUERIES = [
    "hpi_revisions",
    "json_records_wide",
    "hpi_index_upsert",
    "join_key_violations",
    "stream_index_repricing",
    "hpi_index_build",
    "discounts_local_index",
    "json_records_flatten",
]


@pytest.fixture
def folder(tmp_path):
    areas = make_html_table(
        ["Postcode Area", "Postcode Area Name", "Country"], ["LS", "L", "England"]
    )
    return write_tables(
        tmp_path / "tables",
        hpi_payloads=[document(n, 1, RESPONSE) for n in range(NUM_RESPONSES)],
        postcode_pages=[document(1, 1, areas)],
        price_paid=[
            make_sale("A", "2010-01-15", 90_000),
            make_sale("B", "2015-01-15", 80_000),
        ],
        hpi_monthly=[
            (date(year, 1, 1), "england", *[100.0] * 6) for year in (2010, 2015)
        ],
        postcode_areas=[("LS", "L", "England")],
    )


@pytest.fixture
def held_at_once(tmp_path, monkeypatch):
    """Force parsing into one task and return a function listing each batch's response count."""
    log_path = tmp_path / "batches"
    parse_batches = json_walk.parse_batches

    def parse_and_log_batches(batches, **options):
        for batch in parse_batches(batches, **options):
            with log_path.open("a") as log_file:
                print(batch.num_rows, file=log_file)
            yield batch

    monkeypatch.setattr(json_walk, "parse_batches", parse_and_log_batches)
    monkeypatch.setattr(json_records, "spread", lambda df: df.coalesce(1))
    return lambda: [int(line) for line in log_path.read_text().split()]


def assert_all_parsed_in_small_batches(batch_sizes):
    assert sum(batch_sizes) >= NUM_RESPONSES
    assert max(batch_sizes) * len(RESPONSE) < 1_000_000


def test_batch_splitting_keeps_payloads_aligned_with_ids():
    counts = [200_000, 1, None, 90_000, 90_000, 0, 200_000, None]
    payloads = [None if count is None else json.dumps([{}] * count) for count in counts]
    batch = pa.record_batch({"id": range(len(payloads)), "payload": payloads})
    parsed_type = pa.struct({"records": pa.list_(pa.struct({"position": pa.int32()}))})
    parsed_batches = list(json_walk.parse_batches(iter([batch]), dict, parsed_type))
    assert len(parsed_batches) > 3
    combined = pa.concat_batches(parsed_batches)
    assert combined["id"] == batch["id"]
    assert combined["parsed"].field("records").value_lengths().to_pylist() == counts


@pytest.mark.parametrize("name", READER_QUERIES)
def test_queries_parse_responses_in_small_batches(spark, folder, held_at_once, name):
    all_queries()[name](spark, folder).collect()
    assert_all_parsed_in_small_batches(held_at_once())


def test_discount_job_parses_responses_in_small_batches(
    spark, folder, held_at_once, tmp_path
):
    paths = (
        f"{folder}/{name}.parquet"
        for name in ("price_paid", "hpi_payloads", "postcode_pages")
    )
    assert run_discount_job(spark, *paths, str(tmp_path / "data")).summary.count() == 1
    assert_all_parsed_in_small_batches(held_at_once())
