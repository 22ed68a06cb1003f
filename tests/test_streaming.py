"""Tests that streaming results match batch results regardless of order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_edge_case_tables
from tests.builders import SCHEMAS, csv_line, make_sale
from tests.compare import assert_same_rows, run_sql_definition
from undersold import DuplicateKeyError
from undersold.plans.inputs import InputTables
from undersold.sources.sales_csv import read_delivery_lines, summarize_deliveries
from undersold.streaming.change_feed import RegisterUpdater, ReleaseMonitor
from undersold.streaming.deliveries import DeliveryLoader
from undersold.streaming.discounts import DiscountMaintainer, IndexRepricer


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return InputTables(
        spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
    )


@pytest.fixture(scope="module")
def index(inputs):
    return inputs.table("hpi_monthly")


@pytest.fixture(scope="module")
def lookup(inputs):
    return inputs.table("postcode_areas")


@pytest.fixture
def deliver(spark, inputs, tmp_path):
    """Stream a table to a job in two randomly ordered batches, simulating a crash in between."""

    def run_job(table_name, job_cls, *job_inputs):
        table = pq.read_table(f"{inputs.folder}/{table_name}.parquet")
        row_order = random.Random(0).sample(range(table.num_rows), table.num_rows)
        source_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        source_dir.mkdir()
        stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(source_dir))

        pq.write_table(table.take(row_order[::2]), source_dir / "first.parquet")
        job_cls(spark, str(job_dir), *job_inputs).catch_up(stream)
        # Delete the checkpoint commit to simulate a crash just before the batch completes.
        for commit_file in ("0", ".0.crc"):
            (job_dir / "checkpoint" / "commits" / commit_file).unlink()

        pq.write_table(table.take(row_order[1::2]), source_dir / "second.parquet")
        job = job_cls(spark, str(job_dir), *job_inputs)
        job.catch_up(stream)
        return job

    return run_job


def test_delivery_lines_are_loaded_exactly_once(inputs, deliver):
    result = deliver("price_paid_csv", DeliveryLoader).tables()
    assert_same_rows(result.sales, run_sql_definition(inputs.folder, "loaded_sales"))
    assert_same_rows(
        result.quarantine, run_sql_definition(inputs.folder, "sales_csv_rejects")
    )
    assert_same_rows(
        summarize_deliveries(result),
        run_sql_definition(inputs.folder, "stream_sales_csv_load"),
    )


def test_running_loader_ingests_new_delivery_files(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    # The second delivery contains a deliberately malformed line.
    deliveries = {
        "one.csv": csv_line(make_sale("B", "2015-02-10", 1)),
        "two.csv": '"cut off',
    }
    job = DeliveryLoader(spark, str(tmp_path / "job"))
    query = job.start(
        read_delivery_lines(spark, str(source_dir), streaming=True), "100 milliseconds"
    )
    try:
        for name, text in deliveries.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(source_dir / name)
            # Wait twice: a listing that started before the file arrived can end the first wait.
            for _ in range(2):
                query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row[:4] for row in summarize_deliveries(job.tables()).collect()) == [
        ("one.csv", 1, 0, 1),
        ("two.csv", 0, 1, 0),
    ]


def test_streaming_register_updates_match_batch_merge(inputs, deliver):
    job = deliver("price_paid_updates", RegisterUpdater, inputs.table("price_paid"))
    assert_same_rows(
        job.register.sales(), run_sql_definition(inputs.folder, "sales_updates_merge")
    )


def test_duplicate_changes_are_counted_once_across_batches(inputs, lookup, deliver):
    job = deliver("price_paid_updates", ReleaseMonitor, lookup)
    assert_same_rows(
        job.activity(), run_sql_definition(inputs.folder, "stream_release_activity")
    )


def test_late_sales_insert_update_and_delete_resales(inputs, index, lookup, deliver):
    job = deliver("price_paid", DiscountMaintainer, index, lookup)
    assert_same_rows(
        job.discounts.read(), run_sql_definition(inputs.folder, "resale_discounts")
    )
    assert job.discounts.sales.read().count() == inputs.sales.count()


def test_late_payload_does_not_overwrite_newer_payload(inputs, index, lookup, deliver):
    job = deliver("hpi_payloads", IndexRepricer, inputs.sales, index, lookup)
    expected = run_sql_definition(inputs.folder, "hpi_index_upsert").drop_columns(
        "action"
    )
    assert_same_rows(job.index.levels(), expected)
    assert_same_rows(
        job.summary.read(), run_sql_definition(inputs.folder, "stream_index_repricing")
    )


def test_duplicate_lookup_key_fails_before_stream_starts(
    spark, index, lookup, tmp_path
):
    with pytest.raises(DuplicateKeyError):
        DiscountMaintainer(spark, str(tmp_path), index, lookup.union(lookup))
