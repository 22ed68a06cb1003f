"""Tests that documents reach Python workers in small Arrow batches. All documents are synthetic."""

import json
from datetime import date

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
from undersold.sources import html_tables, json_records, json_walk

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

FILLER = "x" * 100_000
NUM_DOCUMENTS = 120

READER_QUERIES = [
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
    years = (2010, 2015)
    records = [
        make_index_record("england", f"{year}-01", 100.0, Detached=100.0)
        for year in years
    ]
    response = json.dumps({"note": FILLER, "items": records})
    page = make_html_table(
        ["Postcode Area", "Postcode Area Name", "Country"], ["LS", FILLER, "England"]
    )
    return write_tables(
        tmp_path / "tables",
        hpi_payloads=[document(n, 1, response) for n in range(NUM_DOCUMENTS)],
        postcode_pages=[document(n, 1, page) for n in range(NUM_DOCUMENTS)],
        price_paid=[
            make_sale("A", "2010-01-15", 90_000),
            make_sale("B", "2015-01-15", 80_000),
        ],
        hpi_monthly=[(date(year, 1, 1), "england", *[100.0] * 6) for year in years],
        postcode_areas=[("LS", "L", "England")],
    )


@pytest.fixture
def bytes_sent_to(spark, tmp_path, monkeypatch):
    """Spy on a worker function's batch sizes, with all documents in one partition and the session limit unset."""
    spark.conf.unset(BATCH_BYTES_KEY)
    for reader in (json_records, html_tables):
        monkeypatch.setattr(reader, "spread", lambda df: df.coalesce(1))

    def spy_on(module, func_name):
        log_path = tmp_path / func_name
        func = getattr(module, func_name)

        def log_batch_size(batch):
            with log_path.open("a") as log_file:
                print(batch.nbytes, file=log_file)
            return batch

        monkeypatch.setattr(
            module,
            func_name,
            lambda batches, **kwargs: func(map(log_batch_size, batches), **kwargs),
        )
        return lambda: [int(line) for line in log_path.read_text().split()]

    return spy_on


def assert_all_sent_in_small_batches(batch_sizes):
    assert sum(batch_sizes) >= NUM_DOCUMENTS * len(FILLER)
    assert max(batch_sizes) < 5_000_000


@pytest.mark.parametrize("name", READER_QUERIES)
def test_queries_limit_json_batch_size(spark, folder, bytes_sent_to, name):
    get_batch_sizes = bytes_sent_to(json_walk, "parse_batches")
    all_queries()[name](spark, folder).collect()
    assert_all_sent_in_small_batches(get_batch_sizes())


def test_session_batch_size_takes_precedence(spark, folder, bytes_sent_to, configure):
    configure(BATCH_BYTES_KEY, "8MB")
    get_batch_sizes = bytes_sent_to(json_walk, "parse_batches")
    assert (
        all_queries()["json_records_wide"](spark, folder).count() == 2 * NUM_DOCUMENTS
    )
    assert 8_000_000 < max(get_batch_sizes()) < 9_000_000


def test_join_key_audit_limits_html_batch_size(spark, folder, bytes_sent_to):
    get_batch_sizes = bytes_sent_to(html_tables, "_decode_entities")
    assert all_queries()["join_key_violations"](spark, folder).collect() == []
    assert_all_sent_in_small_batches(get_batch_sizes())


def test_html_only_query_limits_batch_size(spark, folder, bytes_sent_to):
    get_batch_sizes = bytes_sent_to(html_tables, "_decode_entities")
    assert all_queries()["html_first_table"](spark, folder).count() == 3 * NUM_DOCUMENTS
    assert_all_sent_in_small_batches(get_batch_sizes())


def test_discount_job_limits_json_and_html_batch_sizes(
    spark, folder, bytes_sent_to, tmp_path
):
    get_json_batch_sizes = bytes_sent_to(json_walk, "parse_batches")
    get_html_batch_sizes = bytes_sent_to(html_tables, "_decode_entities")
    paths = (
        f"{folder}/{table_name}.parquet"
        for table_name in ("price_paid", "hpi_payloads", "postcode_pages")
    )
    (row,) = run_discount_job(spark, *paths, str(tmp_path / "data")).summary.collect()
    assert (row.region, row.discount) == ("england", pytest.approx(1 / 9))
    assert_all_sent_in_small_batches(get_json_batch_sizes())
    assert_all_sent_in_small_batches(get_html_batch_sizes())
